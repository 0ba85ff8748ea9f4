"""Text expressions, all built from Spark SQL functions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: ASCII space and controls
# \t \n \v \f \r, the separators \x1c-\x1f, NEL, NBSP and the Unicode spaces.
# Spark's trim() removes only the ASCII space, so stripping uses this class.
WHITESPACE_CLASS = (
    r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}"
    r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

_STRIP_RE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
_BLANK_RE = rf"^{WHITESPACE_CLASS}*$"

# An item entry with a trailing quantity, such as "suya wrap(x2)" or "tea(X3)":
# a non-empty name, then "(x" or "(X", digits and ")" at the very end.
QUANTITY_SUFFIX_RE = r"^(.+?)\([xX]([0-9]+)\)$"


def strip(col: Column) -> Column:
    """Remove surrounding white space (tabs, newlines, Unicode spaces)."""
    return F.regexp_replace(col, _STRIP_RE, "")


def is_blank(col: Column) -> Column:
    """True for empty or white-space-only text; null stays null."""
    return col.rlike(_BLANK_RE)


def split_entries(col: Column) -> Column:
    """Comma-separated entries, stripped, blanks dropped; null gives []."""
    parts = F.split(F.coalesce(col, F.lit("")), ",", -1)
    stripped = F.transform(parts, strip)
    return F.filter(stripped, lambda e: e != F.lit(""))


def entry_name(entry: Column) -> Column:
    """Item name of a stripped entry: the text before a quantity suffix."""
    return F.when(
        entry.rlike(QUANTITY_SUFFIX_RE), strip(F.regexp_extract(entry, QUANTITY_SUFFIX_RE, 1))
    ).otherwise(entry)


def entry_quantity(entry: Column) -> Column:
    """Quantity of a stripped entry: the suffix number, else 1."""
    return F.when(
        entry.rlike(QUANTITY_SUFFIX_RE),
        F.regexp_extract(entry, QUANTITY_SUFFIX_RE, 2).try_cast("int"),
    ).otherwise(F.lit(1))


def code_points(col: Column) -> Column:
    """The characters of a string as an array, one element per code point."""
    return F.regexp_extract_all(col, F.lit("(?s)."), 0)
