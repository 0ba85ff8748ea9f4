"""Exact and approximate vector search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import neighbours, topk
from tillroll.llm.neighbours import nearest
from tillroll.llm.topk import SortedLists, top_k

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def _rows(n: int, size: int = 8) -> list[tuple]:
    numbers = np.random.default_rng(3).standard_normal((n, size)).astype(np.float32)
    rows = [(i, [float(x) for x in v], "extra") for i, v in enumerate(numbers)]
    copies = [(n + i, rows[1][1], "copy") for i in range(30)]
    odd = [(900, None, "x"), (920, [], "x"), (940, [None] * size, "x"), (960, [float("nan")] * size, "x"), (None, rows[0][1], "x")]
    return rows + copies + odd


def _best(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, float]]:
    scores = [(-float(v @ vectors[query]), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_top_k_equals_brute_force_with_copies_and_odd_vectors(spark):
    rows = _rows(200)
    found = top_k(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", F.col("vec_id") % 20 == 0, k=5).collect()
    whole = {i: np.floor(np.array(v, np.float64) * 64) for i, v, _ in rows if i is not None and i < 900}
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got == {q: _best(whole, q, 5) for q in whole if q % 20 == 0}


def test_sorted_lists_stop_only_when_the_bound_is_beaten():
    vectors = np.random.default_rng(5).integers(-3, 4, (3000, 4))
    lists = SortedLists(np.arange(3000), vectors)
    for q in (*range(0, 300, 50), 299):
        ids, scores = lists.search(vectors[q], 10, q)
        want = _best(dict(enumerate(vectors)), q, 10)
        assert list(zip(ids.tolist(), scores.tolist(), strict=True)) == want


def test_nearest_on_a_small_table_is_exact_with_ties_by_id(spark):
    rows = _rows(120) + [(980, [0.0] * 8, "zero")]
    found = nearest(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", F.col("vec_id") % 20 == 0, k=10).collect()
    vectors = {i: np.array(v, np.float64) for i, v, _ in rows if i is not None and i < 900}
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["score"] == pytest.approx(vectors[r["query_id"]] @ vectors[r["vec_id"]], abs=1e-9)
    assert got == {q: [i for i, _ in _best(vectors, q, 10)] for q in vectors if q % 20 == 0}


@pytest.mark.parametrize(("search", "scale"), [(top_k, 64), (nearest, None)])
def test_repeated_rows_and_a_frequent_id_lose_nothing(spark, monkeypatch, search, scale):
    monkeypatch.setattr(topk, "VECTORS_A_BLOCK", 16)
    vectors = np.random.default_rng(9).standard_normal((60, 8)).astype(np.float32)
    rows = [(7 if i % 3 == 0 else i, [float(x) for x in v], "") for i, v in enumerate(vectors)]
    # Id 7 has a third of the vectors; ids 20 and 40 ask, 20 with two vectors; every row stands twice.
    rows.append((20, rows[1][1], ""))
    found = search(spark.createDataFrame(rows * 2, SCHEMA), "vec_id", "embedding", F.col("vec_id") % 20 == 0, k=10).collect()
    whole = [(i, np.floor(np.array(v, np.float64) * scale) if scale else np.array(v, np.float64)) for i, v, _ in rows]
    want = []
    for query, q in whole:
        if query % 20 == 0:
            best = sorted((-float(v @ q), i) for i, v in whole if i != query)[:10]
            want += [(query, rank, i, round(-s, 6)) for rank, (s, i) in enumerate(best, 1)]
    assert sorted((r["query_id"], r["rank"], r["vec_id"], round(float(r["score"]), 6)) for r in found) == sorted(want)


def test_visitors_of_a_busy_node_meet_in_groups_of_bounded_size(spark, monkeypatch):
    largest, meet = [], neighbours._meet

    def watched(visits, *rest):
        largest.append(visits.where("seeks").groupBy("node").count().agg(F.max("count")).first()[0])
        return meet(visits, *rest)

    monkeypatch.setattr(neighbours, "_meet", watched)
    monkeypatch.setattr(neighbours, "GATHERED", 64)
    # The first vectors are by far the longest, so nearly every list names them.
    vectors = np.abs(np.random.default_rng(4).standard_normal((1200, 8))).astype(np.float32)
    vectors[:20] *= 50
    rows = [(i, [float(x) for x in v], "") for i, v in enumerate(vectors)]
    found = nearest(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", F.col("vec_id") % 4 == 0, k=5).collect()
    assert max(largest) < 2 * 64
    right = {(q, i) for q in range(0, 1200, 4) for i, _ in _best(dict(enumerate(vectors.astype(np.float64))), q, 5)}
    assert len(right & {(r["query_id"], r["vec_id"]) for r in found}) > 0.95 * len(right)


def test_top_k_takes_any_number_of_vector_lengths(spark):
    rows = [(2 * size + i, [1.0] * size, "") for size in range(1, 1102) for i in range(2)]
    found = top_k(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", F.col("vec_id") % 2 == 0, k=3, scale=1).collect()
    assert sorted((r["query_id"], r["vec_id"], r["score"]) for r in found) == [(2 * n, 2 * n + 1, n) for n in range(1, 1102)]


@pytest.mark.parametrize("search", [top_k, nearest])
def test_empty_table_and_lone_vector(spark, search):
    empty = spark.createDataFrame([], SCHEMA)
    assert search(empty, "vec_id", "embedding", F.lit(True)).count() == 0
    lone = spark.createDataFrame([(1, [1.0, 2.0], "x")], SCHEMA)
    assert search(lone, "vec_id", "embedding", F.lit(True)).count() == 0


def test_very_small_and_very_large_values_are_told_apart(spark):
    vectors = np.random.default_rng(9).standard_normal((300, 8))
    for scale in (1e-9, 1e9):
        rows = [(i, [float(x) for x in v * scale], "") for i, v in enumerate(vectors)]
        found = nearest(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", F.col("vec_id") % 50 == 0, k=5).collect()
        want = {(q, i) for q in range(0, 300, 50) for i, _ in _best(dict(enumerate(vectors)), q, 5)}
        assert len({(r["query_id"], r["vec_id"]) for r in found} & want) >= 0.9 * len(want)


def test_top_k_takes_large_components(spark):
    rows = [(0, [1.0], ""), (1, [2.0**30], ""), (2, [2.0**31], ""), (3, [-(2.0**31)], "")]
    found = top_k(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", F.col("vec_id") == 0, k=2).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found) == [(1, 2, 2**43), (2, 1, 2**42)]


@pytest.mark.parametrize("tail", [0, 3])
def test_queries_meet_each_vector_together_and_stop_early(tail):
    rng = np.random.default_rng(8)
    # With a tail a few vectors are far longer than the rest, so they hold all the best places.
    vectors = (rng.standard_normal((4000, 8)) * 5000 * np.exp(tail * rng.standard_normal((4000, 1)))).astype(np.int64)
    lists, fetched = topk.SortedLists(np.arange(4000), vectors), []

    class Watched:
        def __getitem__(self, rows):
            fetched.extend(rows.tolist())
            return vectors[rows].astype(np.float64)

    lists.vectors = Watched()
    asked = np.arange(0, 4000, 40)
    places, ids, _ = lists.search_all(vectors[asked], 5, asked)
    found = {(int(asked[p]), int(i)) for p, i in zip(places, ids, strict=True)}
    assert found == {(int(q), i) for q in asked for i, _ in _best(dict(enumerate(vectors)), q, 5)}
    assert len(fetched) == len(set(fetched))
    assert len(fetched) < 2000 or not tail
