"""Order items: parsing, fuzzy correction against the menu, rebuilt text.

``order_items`` is free text such as ``"suya wrap(x2), iced tea"``.  It is
parsed into one row per entry; each *distinct* lower-cased name is scored
once against every menu item (the menu, a reference table, is broadcast
after a size check), so a typo repeated a million times costs one scoring.  The
corrections are then joined back to the entries and folded per sale in
position order.

The similarity is 200 * LCS / (len a + len b) (see
:mod:`tillroll.functions.similarity`).  A name is replaced by its best menu
item (ties to the earlier menu position) when ``cutoff * (len a + len b) <=
200 * LCS``; the test is exact, before any rounding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.similarity import char_masks, lcs_length, similarity
from tillroll.functions.text import code_points, entry_name, entry_quantity, split_entries

TYPO_CUTOFF = 75.0
# The menu side of the scoring is broadcast only up to this many items.
MAX_BROADCAST_MENU = 100_000


def order_lines(sales: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """One row per non-blank entry: position, name (case kept) and quantity, after the ``carried`` columns of its sale."""
    of_sale = [*carried, "file_path", "seq"]
    entries = sales.select(*of_sale, F.posexplode(split_entries(F.col("order_items"))).alias("pos", "_entry"))
    return entries.select(
        *of_sale,
        F.col("pos").cast("int").alias("pos"),
        entry_name(F.col("_entry")).alias("item_name"),
        entry_quantity(F.col("_entry")).alias("quantity"),
    )


def distinct_names(lines: DataFrame) -> DataFrame:
    return lines.select(F.lower("item_name").alias("name")).distinct()


def _menu_side(menu: DataFrame) -> DataFrame:
    """Menu items with characters and masks, prepared once per menu."""
    prepared = char_masks(menu.select("menu_item_id", "menu_pos", "item_name"), "menu_item_id", "item_name")
    return prepared.join(menu.select("menu_item_id", "menu_pos", F.col("item_name").alias("menu_name")), "menu_item_id")


def item_match_candidates(names: DataFrame, menu: DataFrame) -> DataFrame:
    """Every (name, menu item) pair with its similarity and rank for the name.

    ``menu`` is the menu dimension.  The pair set is names x menu items; the
    menu side is broadcast to the tasks holding the names when its row count
    is within :data:`MAX_BROADCAST_MENU`.
    """
    side = _menu_side(menu)
    if menu.count() <= MAX_BROADCAST_MENU:
        side = F.broadcast(side)
    a = code_points(F.col("name"))
    pairs = names.crossJoin(side).select(
        "name",
        "menu_item_id",
        "menu_pos",
        "menu_name",
        F.size(a).alias("_la"),
        F.size("_chars").alias("_lb"),
        lcs_length(a, F.col("_chars"), F.col("_masks")).alias("_lcs"),
    )
    return pairs.withColumn("_score", similarity(F.col("_lcs"), F.col("_la"), F.col("_lb")))


def rank_candidates(candidates: DataFrame) -> DataFrame:
    by_name = Window.partitionBy("name").orderBy(F.desc("_score"), F.asc("menu_pos"))
    return candidates.select(
        "name",
        "menu_item_id",
        "menu_name",
        F.bround("_score", 1).alias("score"),
        F.row_number().over(by_name).cast("int").alias("rank"),
    )


def item_name_corrections(names: DataFrame, menu: DataFrame, cutoff: float = TYPO_CUTOFF) -> DataFrame:
    """Per distinct lower-cased name: its correction, score and whether it changed."""
    best = (
        item_match_candidates(names, menu)
        .groupBy("name")
        .agg(
            F.min_by(
                F.struct("menu_name", "_lcs", "_la", "_lb", "_score"),
                F.struct((-F.col("_score")).alias("s"), F.col("menu_pos")),
            ).alias("_best")
        )
    )
    joined = names.join(best, "name", "left")
    b = F.col("_best")
    exact = F.coalesce(b["menu_name"] == F.col("name"), F.lit(False))
    close = F.coalesce(
        F.lit(float(cutoff)) * (b["_la"] + b["_lb"]).cast("double") <= F.lit(200.0) * b["_lcs"].cast("double"),
        F.lit(False),
    )
    ok = exact | close
    return joined.select(
        "name",
        F.when(ok, b["menu_name"]).otherwise(F.col("name")).alias("corrected"),
        F.when(exact, F.lit(100.0)).otherwise(F.coalesce(F.bround(b["_score"], 1), F.lit(0.0))).alias("score"),
        (ok & ~exact).alias("changed"),
        ok.alias("on_menu"),
    )


def name_corrections_of(sales: DataFrame, menu: DataFrame, cutoff: float = TYPO_CUTOFF) -> DataFrame:
    """The corrections of every distinct item name ordered in ``sales``."""
    return item_name_corrections(distinct_names(order_lines(sales)), menu, cutoff)


def corrected_lines(
    sales: DataFrame,
    menu: DataFrame,
    cutoff: float = TYPO_CUTOFF,
    corrections: DataFrame | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Order lines with the correction of their lower-cased name attached.

    ``corrections`` may be given precomputed (one row per distinct name, as
    from :func:`name_corrections_of`); a run that writes it once and reads it
    back lets Spark see its real size and broadcast it, so the order lines
    are not shuffled for this join.
    """
    lines = order_lines(sales, carried).withColumn("name", F.lower("item_name"))
    if corrections is None:
        corrections = item_name_corrections(distinct_names(lines), menu, cutoff)
    return lines.join(corrections, "name", "left")


def clean_order_items(
    sales: DataFrame, menu: DataFrame, cutoff: float = TYPO_CUTOFF, corrections: DataFrame | None = None
) -> DataFrame:
    """Add ``order_items_clean`` and ``order_items_typo_fixed`` to every sale row.

    The clean text lists corrected names in position order, with ``(xN)``
    only when N > 1, separated by ``", "``; the flag is set when any entry
    changed (a change of case alone does not count).  Null or blank items
    give ``""`` and false.
    """
    lines = corrected_lines(sales, menu, cutoff, corrections)
    text = F.when(
        F.coalesce(F.col("quantity"), F.lit(1)) > 1,
        F.concat(F.col("corrected"), F.lit("(x"), F.col("quantity").cast("string"), F.lit(")")),
    ).otherwise(F.col("corrected"))
    # Copies of a record share (file_path, seq) and have identical lines.  A set
    # drops the repeats before the shuffle, so a record repeated many times
    # still folds only its own entries in one task.
    per_sale = lines.groupBy("file_path", "seq").agg(
        F.array_sort(F.collect_set(F.struct("pos", text.alias("text")))).alias("_entries"),
        F.bool_or("changed").alias("_fixed"),
    )
    cleaned = per_sale.select(
        "file_path",
        "seq",
        F.array_join(F.transform("_entries", lambda e: e["text"]), ", ").alias("order_items_clean"),
        "_fixed",
    )
    return (
        sales.join(cleaned, ["file_path", "seq"], "left")
        .withColumn("order_items_clean", F.coalesce("order_items_clean", F.lit("")))
        .withColumn("order_items_typo_fixed", F.coalesce("_fixed", F.lit(False)))
        .drop("_fixed")
    )


def item_correction_audit(sales: DataFrame, menu: DataFrame, cutoff: float = TYPO_CUTOFF) -> DataFrame:
    """Every order line with its correction, score and on-menu flag."""
    return corrected_lines(sales, menu, cutoff).select(
        "file_path",
        "seq",
        "pos",
        F.col("item_name").alias("original"),
        "corrected",
        "changed",
        F.col("score").alias("match_score"),
        F.col("on_menu").alias("on_menu_after_correction"),
    )


def top_ordered_items(sales: DataFrame, menu: DataFrame, top_n: int = 8, cutoff: float = TYPO_CUTOFF) -> DataFrame:
    """The most mentioned corrected names (mentions, not units)."""
    counts = (
        corrected_lines(sales, menu, cutoff)
        .groupBy(F.col("corrected").alias("item_name"))
        .agg(F.count(F.lit(1)).alias("n_mentions"))
    )
    order = [F.desc("n_mentions"), F.asc("item_name")]
    top = counts.orderBy(*order).limit(top_n)
    return top.select(
        "item_name", "n_mentions", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    ).orderBy("rank")


def unmatched_items(sales: DataFrame, menu: DataFrame, cutoff: float = TYPO_CUTOFF) -> DataFrame:
    """Order lines whose corrected name is not a menu name."""
    return (
        corrected_lines(sales, menu, cutoff)
        .filter(~F.col("on_menu"))
        .select("file_path", "seq", "pos", F.col("corrected").alias("item_name"), "quantity")
    )


def item_line_violations(sales: DataFrame, menu: DataFrame, cutoff: float = TYPO_CUTOFF) -> DataFrame:
    """Order lines that break a rule of the stored item lines, one row per broken rule.

    A quantity must be positive and fit an int; the corrected name must be on
    the menu; and an item counts once per sale, so that all but its last line
    are reported.
    """
    lines = corrected_lines(sales, menu, cutoff)
    last = F.max("pos").over(Window.partitionBy("file_path", "seq", "corrected"))
    # A quantity too large for an int was parsed as null.
    bad_quantity = F.coalesce(F.col("quantity") < 1, F.lit(True))
    rules = F.array(
        F.when(bad_quantity, "quantity:range"),
        F.when(~F.col("on_menu"), "menu_item_id:foreign_key"),
        F.when(F.col("on_menu") & (F.col("pos") < F.col("_last")), "menu_item_id:unique"),
    )
    return lines.withColumn("_last", last).select(
        "file_path", "seq", "pos", F.col("corrected").alias("item_name"), F.explode(F.array_compact(rules)).alias("rule")
    )
