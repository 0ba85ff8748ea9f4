"""Licenses named, linked or quoted in texts, by ordered signature rules.

A text becomes a row of words (letters, digits and non-ASCII characters in
small letters).  A signature is tried only if its keyword is among them, so
most texts meet none.  Detections overlap by nature: a notice names the
license, whose name holds a shorter name.  One that lies within a stronger or
longer detection is outranked; it stays in the result, marked as such.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import column, with_fields
from tillroll.llm.license_rules import SIGNATURES

#: How sure each kind of detection is, strongest first.
STRENGTH = {"text": 1.0, "notice": 0.95, "link": 0.8, "name": 0.5, "phrase": 0.3}
KINDS = list(STRENGTH)
#: Bytes of a text that are split into words at once.
SEGMENT = 1 << 20

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def normalised(text: str) -> str:
    return b" ".join(text.encode().translate(_WORDS).split()).decode()


def _segments(raw: bytes) -> Iterator[list[bytes]]:
    """The words of a text, some at a time."""
    clean, at = raw.translate(_WORDS), 0
    while at < len(clean):
        end = clean.find(b" ", at + SEGMENT)
        end = len(clean) if end < 0 else end
        yield clean[at:end].split()
        at = end


class Signatures:
    """All signatures, those of ``phrases`` (phrase, label) included."""

    def __init__(self, phrases: tuple[tuple[str, str], ...]):
        #: (words that must all occur, [(kind, label, expression)])
        self.groups: list[tuple[frozenset[bytes], list[tuple[int, str, re.Pattern]]]] = []
        labels = {}
        for line in filter(None, SIGNATURES.splitlines()):
            if line.startswith("["):
                self.groups.append((frozenset([line[1:-1].encode()]), []))
            else:
                kind, label, expression = line.split(" ", 2)
                labels[label] = normalised(label)
                self._add(kind, label, expression)
        self.groups.append((frozenset([b"spdx"]), []))
        for label, words in labels.items():
            self._add("notice", label, f"spdx license identifier {words}")
        for phrase, label in phrases:
            words = normalised(phrase)
            self.groups.append((frozenset(words.encode().split()), []))
            self._add("phrase", label, words)
        self.keywords = frozenset().union(*[words for words, _ in self.groups])

    def _add(self, kind: str, label: str, expression: str) -> None:
        self.groups[-1][1].append((KINDS.index(kind), label, re.compile(f" (?:{expression})(?= )".encode())))

    def scan(self, raw: bytes) -> tuple[int, list[tuple[int, int, str, str, bool]]]:
        """Number of words, and (first word, last word, label, kind, outranked) by place."""
        n, seen = 0, set()
        for words in _segments(raw):
            n += len(words)
            seen |= self.keywords.intersection(words)
        tried = [rules for words, rules in self.groups if words <= seen]
        if not tried:
            return n, []
        joined = b" " + b" ".join(b" ".join(words) for words in _segments(raw)) + b" "
        found = [
            (m.start(), -m.end(), kind, order, label)
            for order, (kind, label, expression) in enumerate(rule for rules in tried for rule in rules)
            for m in expression.finditer(joined)
        ]
        out, reach, at, word = [], [0] * len(KINDS), 0, 0
        for start, end, kind, _, label in sorted(found):
            word += joined.count(b" ", at, start)
            at = start
            # What came before starts no later; so it holds this one if it reaches as far.
            outranked = max(reach[: kind + 1]) >= -end
            reach[kind] = max(reach[kind], -end)
            out.append((word, word + joined.count(b" ", start, -end) - 1, label, KINDS[kind], outranked))
        return n, out


@lru_cache(4)
def signatures_here(phrases: tuple[tuple[str, str], ...]) -> Signatures:
    """The compiled signatures of a worker, kept between tasks."""
    return Signatures(phrases)


def find_licenses(df: DataFrame, text: str, phrases: Mapping[str, str] | None = None) -> DataFrame:
    """``df`` with ``n_words`` and ``licenses``, every detection by place.

    A detection has ``first_word`` and ``last_word`` (from 0), ``label``,
    ``kind``, ``outranked`` and ``strength`` (0 to 1).  ``phrases`` adds plain
    phrases with their labels, as the weakest kind.  Null and empty texts have
    no words and no detections.  Existing columns with the new names are
    replaced; repeated rows get the same result.
    """
    given = tuple((phrases or {}).items())
    fields = [("first_word", pa.int64()), ("last_word", pa.int64()), ("label", pa.string()), ("kind", pa.string()), ("outranked", pa.bool_())]
    item = "struct<first_word: bigint, last_word: bigint, label: string, kind: string, outranked: boolean, strength: double>"

    @F.arrow_udf(f"n_words bigint, licenses array<{item}>")
    def scanned(texts: pa.Array) -> pa.Array:
        signatures, counts, ends, found = signatures_here(given), [], [0], []
        for value in texts:
            n, detections = signatures.scan(value.as_buffer().to_pybytes() if value.is_valid else b"")
            counts.append(n)
            found += detections
            ends.append(len(found))
        columns = [pa.array([d[i] for d in found], kind) for i, (_, kind) in enumerate(fields)]
        columns.append(pa.array([STRENGTH[d[3]] for d in found], pa.float64()))
        items = pa.StructArray.from_arrays(columns, [*[name for name, _ in fields], "strength"])
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)], ["n_words", "licenses"])

    return with_fields(df, scanned(column(text)), ["n_words", "licenses"])
