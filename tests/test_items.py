"""Item parsing, similarity and correction on orders with known answers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators import items as IT

MENU = ["suya wrap", "pepper soup", "iced tea", "meat pie", "moi moi", "yam fries"]

# order text: (its lines, the cleaned text, whether a typo was fixed)
ORDERS = {
    "Suya Wrap(x2), iced tae": ([("Suya Wrap", 2), ("iced tae", 1)], "suya wrap(x2), iced tea", True),
    " moi moi , ,meat pie(X3)\t": ([("moi moi", 1), ("meat pie", 3)], "moi moi, meat pie(x3)", False),
    "sushi roll": ([("sushi roll", 1)], "sushi roll", False),
    "yam fires(x0), tea (x2) (x3)": ([("yam fires", 0), ("tea (x2)", 3)], "yam fries, tea (x2)(x3)", True),
    " , \t": ([], "", False),
    "": ([], "", False),
    None: ([], "", False),
}


def longest_common(a: str, b: str) -> int:
    """Length of the longest common subsequence, by the textbook recursion."""
    best = {}
    for i in range(len(a) + 1):
        for j in range(len(b) + 1):
            if not i or not j:
                best[i, j] = 0
            elif a[i - 1] == b[j - 1]:
                best[i, j] = best[i - 1, j - 1] + 1
            else:
                best[i, j] = max(best[i - 1, j], best[i, j - 1])
    return best[len(a), len(b)]


def ratio(a: str, b: str) -> float:
    return 200.0 * longest_common(a, b) / (len(a) + len(b)) if a or b else 100.0


def _orders(spark, texts):
    rows = [("f.json", i, f"r{i}", text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, seq int, record_id string, order_items string")


@pytest.fixture(scope="module")
def sales(spark):
    return _orders(spark, ORDERS)


@pytest.fixture(scope="module")
def menu(spark):
    rows = [(i + 1, i, name) for i, name in enumerate(MENU)]
    return spark.createDataFrame(rows, "menu_item_id int, menu_pos int, item_name string")


def test_order_lines(sales):
    got = {(r.seq, r.pos): (r.item_name, r.quantity) for r in IT.order_lines(sales).collect()}
    assert got == {(i, pos): line for i, (lines, _, _) in enumerate(ORDERS.values()) for pos, line in enumerate(lines)}


def test_cleaned_text_and_flag(sales, menu):
    got = {r.seq: (r.order_items_clean, r.order_items_typo_fixed) for r in IT.clean_order_items(sales, menu).collect()}
    assert got == {i: (text, fixed) for i, (_, text, fixed) in enumerate(ORDERS.values())}


def test_corrections_and_their_scores(spark, menu):
    names = spark.createDataFrame([("iced tae",), ("yam fires",), ("meat pie",), ("xyz",)], "name string")
    got = {r.name: (r.corrected, r.changed, r.score, r.on_menu) for r in IT.item_name_corrections(names, menu).collect()}
    assert got["iced tae"] == ("iced tea", True, 87.5, True)
    assert got["yam fires"] == ("yam fries", True, 88.9, True)
    assert got["meat pie"] == ("meat pie", False, 100.0, True)
    assert got["xyz"][:2] == ("xyz", False) and not got["xyz"][3]


def test_equal_scores_rank_by_menu_position(spark):
    menu = spark.createDataFrame([(7, 0, "abcx"), (3, 1, "abcy")], "menu_item_id int, menu_pos int, item_name string")
    names = spark.createDataFrame([("abcz",)], "name string")
    ranked = IT.rank_candidates(IT.item_match_candidates(names, menu)).collect()
    assert [(r.menu_name, r.score) for r in sorted(ranked, key=lambda r: r["rank"])] == [("abcx", 75.0), ("abcy", 75.0)]


def test_unmatched_and_most_mentioned_items(spark, sales, menu):
    off_menu = sorted((r.seq, r.pos, r.item_name) for r in IT.unmatched_items(sales, menu).collect())
    assert off_menu == [(2, 0, "sushi roll"), (3, 1, "tea (x2)")]
    orders = _orders(spark, ["iced tea, Iced Tae(x9)", "moi moi", "meat pie, iced tea"])
    top = IT.top_ordered_items(orders, menu, top_n=2).collect()
    assert [(r.item_name, r.n_mentions, r.rank) for r in top] == [("iced tea", 3, 1), ("meat pie", 1, 2)]


def test_empty_menu_changes_nothing(spark, sales):
    empty = spark.createDataFrame([], "menu_item_id int, menu_pos int, item_name string")
    rows = IT.item_name_corrections(IT.distinct_names(IT.order_lines(sales)), empty).collect()
    assert len(rows) == 7 and all((r.corrected, r.changed, r.score) == (r.name, False, 0.0) for r in rows)


def test_copies_of_a_record_do_not_double_its_items(spark, menu):
    copies = _orders(spark, ["moi moi(x2), iced tea"])
    out = IT.clean_order_items(copies.union(copies), menu).collect()
    assert [r.order_items_clean for r in out] == ["moi moi(x2), iced tea"] * 2


def test_long_menu_names_use_the_table_path(spark):
    long_name = "pepper soup with a very long description that goes past sixty two letters"
    menu = spark.createDataFrame([(1, 0, long_name), (2, 1, "moi moi")], "menu_item_id int, menu_pos int, item_name string")
    names = spark.createDataFrame([("pepper soup with a long description",), ("mio moi",)], "name string")
    got = {(r.name, r.menu_name): r.score for r in IT.rank_candidates(IT.item_match_candidates(names, menu)).collect()}
    for (name, menu_name), score in got.items():
        assert score == round(ratio(name, menu_name), 1)


def test_random_pairs_match_brute_force(spark):
    from tillroll.functions.similarity import char_masks, lcs_length, similarity
    from tillroll.functions.text import code_points

    rng = random.Random(11)
    alphabet = "abcdeé ọ́x"
    pairs = []
    for i in range(300):
        a = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 20)))
        b = "".join(rng.choice(alphabet) for _ in range(rng.choice([rng.randint(0, 12), rng.randint(60, 90)])))
        pairs.append((i, a, b))
    df = spark.createDataFrame(pairs, "id int, a string, b string")
    masked = char_masks(df.select("id", "b"), "id", "b").join(df, "id")
    a_chars = code_points(F.col("a"))
    out = masked.select(
        "id", "a", "b",
        similarity(lcs_length(a_chars, F.col("_chars"), F.col("_masks")), F.size(a_chars), F.size("_chars")).alias("s"),
    ).collect()
    assert len(out) == len(pairs)
    for r in out:
        assert r.s == pytest.approx(ratio(r.a, r.b)), (r.a, r.b)


def test_item_line_violations(spark, menu):
    orders = ["iced tea(x0), meat pie", "moi moi, meat pie, moi mio(x2)", "sushi roll, sushi roll(x9999999999)", "meat pie", "", None]
    got = {(r.seq, r.pos, r.item_name, r.rule) for r in IT.item_line_violations(_orders(spark, orders), menu).collect()}
    assert got == {
        (0, 0, "iced tea", "quantity:range"),
        (1, 0, "moi moi", "menu_item_id:unique"),
        (2, 0, "sushi roll", "menu_item_id:foreign_key"),
        (2, 1, "sushi roll", "menu_item_id:foreign_key"),
        (2, 1, "sushi roll", "quantity:range"),
    }
