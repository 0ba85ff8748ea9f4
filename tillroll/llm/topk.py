"""Exact top-k search with the threshold algorithm over sorted lists.

Vectors become whole numbers, ``floor(scale * x)``.  Every block of vectors
keeps one list a dimension, sorted by value.  Queries read all lists from both
ends in growing steps and score the vectors they meet; each stops when the best
score any unseen vector could have is below its k-th result.  Ties go to the
smaller id, so the search goes on while the bound equals it.

A list has two ends only, so queries that read side by side meet at most twice
the vectors that one of them would, and score them in one matrix product.

Queries and vectors meet as packed blocks: each task handles one block of
queries on one block of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored

VECTORS_A_BLOCK = 16_384
QUERIES_A_BLOCK = 1_024
#: Queries that read the lists side by side; their scores take 32 MB for a full block.
READ_TOGETHER = 256
FIRST_DEPTH = 16


class SortedLists:
    """One block of vectors with a sorted list for every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.ranks = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.ranks, 0)

    def search(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best, best first, without ``own``."""
        return self.search_all(query[None], k, np.array([own]))[1:]

    def search_all(self, queries: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place of the query, id, score) of the k best of every query, without its ``own`` id."""
        parts = [self._together(queries[at : at + READ_TOGETHER], k, own[at : at + READ_TOGETHER], at) for at in range(0, len(queries), READ_TOGETHER)]
        places, ids, scores = map(np.concatenate, zip(*parts, strict=True))
        return places, ids, scores.astype(np.int64)

    def _together(self, queries: np.ndarray, k: int, own: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n, queries = len(self.ids), queries.astype(np.float64)
        upward, downward = np.maximum(queries, 0), np.minimum(queries, 0)
        seen, depth, places = np.zeros(n, bool), 0, np.arange(len(queries))
        # One column a vector, in the order in which they are met.
        met, scores = np.empty(0, np.int64), np.empty((len(queries), n))
        found = []
        while len(places):
            upto = min(n, max(4 * depth, FIRST_DEPTH))
            new = np.zeros(n, bool)
            new[self.ranks[depth:upto]] = new[self.ranks[n - upto : n - depth]] = True
            fresh, start = np.flatnonzero(new & ~seen), len(met)
            seen, depth, met = seen | new, upto, np.concatenate([met, fresh])
            # Whole numbers below 2**53 are exact in double precision.
            here = scores[: len(places), : len(met)]
            here[:, start:] = queries[places] @ self.vectors[fresh].T
            here[:, start:][own[places, None] == self.ids[fresh]] = -np.inf
            done = np.full(len(places), len(met) == n)
            if len(met) < n:
                bound = upward[places] @ self.values[n - depth] + downward[places] @ self.values[depth - 1]
                # The k-th score is looked up only where the best one is above the bound.
                near = np.flatnonzero(here.max(1) > bound) if len(met) >= k else []
                done[near] = [np.partition(here[i], -k)[-k] > bound[i] for i in near]
            for i in np.flatnonzero(done):
                kth = np.partition(here[i], -k)[-k] if len(met) > k else -np.inf
                best = np.flatnonzero((here[i] >= kth) & np.isfinite(here[i]))
                best = best[np.lexsort((self.ids[met[best]], -here[i, best]))][:k]
                found.append((np.full(len(best), first + places[i]), self.ids[met[best]], here[i, best]))
            if done.any():
                places = places[~done]
                scores[: len(places), : len(met)] = here[~done]
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def usable(vector: Column) -> Column:
    """Whether a vector is present and holds finite numbers only."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(odd, F.lit(True))


def packed(df: DataFrame, rows_a_block: int, block: str, length: str, ids: str, vectors: str) -> DataFrame:
    """(id, v) rows as blocks of bytes: 64-bit ids and whole numbers.

    The vectors of a block have one length.  Every block has a number of its own, which lasts once the blocks are stored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        count = size = 0

        def pack() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            keys = table.column(0).to_numpy().astype(np.int64)
            flat = table.column(1).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array([size]), pa.array([keys.tobytes()]), pa.array([flat.tobytes()])], [length, ids, vectors])

        for batch in batches:
            sizes = pc.list_value_length(batch.column(1)).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
            for start, stop in zip(edges, edges[1:], strict=False):
                for at in range(start, stop, rows_a_block):
                    part = batch.slice(at, min(rows_a_block, stop - at))
                    if waiting and (count + part.num_rows > rows_a_block or size != sizes[at]):
                        yield pack()
                        waiting, count = [], 0
                    waiting.append(part)
                    count, size = count + part.num_rows, int(sizes[at])
        if waiting:
            yield pack()

    blocks = df.sortWithinPartitions(F.size("v")).mapInArrow(run, f"{length} bigint, {ids} binary, {vectors} binary")
    return blocks.select(F.monotonically_increasing_id().alias(block), length, ids, vectors)


def top_k(df: DataFrame, key: str, vector: str, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, ``key``, score): the k best others of every query row.

    ``key`` is a whole number.  Vectors that are null, empty or hold null or
    non-finite components take no part, and so do vectors of another length
    than the query's.  Fewer than k candidates give fewer rows; equal scores
    rank by key.  Rows equal in key and whole numbers count once, as queries
    and as candidates; a key with several vectors is ranked for each of them.
    Rows with the query's own key are no candidates.
    """
    whole = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = df.where(usable(F.col(f"`{vector}`")) & F.col(f"`{key}`").isNotNull())
    rows = rows.select(F.col(f"`{key}`").cast("long").alias("id"), whole.alias("v"), is_query.alias("asks"))
    parts = max(1, -(-rows.count() // VECTORS_A_BLOCK))
    # Copies are folded before they meet, and the vectors of a frequent id are spread.
    vectors = rows.select("id", "v").distinct().coalesce(parts)
    queries = rows.where("asks").select("id", "v").distinct().coalesce(parts)
    left = stored(packed(vectors, VECTORS_A_BLOCK, "block", "length", "ids", "vectors"), "topk-blocks")
    right = stored(packed(queries, QUERIES_A_BLOCK, "asked", "query_length", "query_ids", "queries"), "topk-queries")
    # Two inequalities, as an equality would gather all blocks of one length in one task.
    blocks = left.join(right, (F.col("length") <= F.col("query_length")) & (F.col("length") >= F.col("query_length")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple[int, SortedLists] | None = None
        for batch in batches:
            for pair in batch.to_pylist():
                length = pair["length"]
                if known is None or known[0] != pair["block"]:
                    vectors = np.frombuffer(pair["vectors"], np.int64).reshape(-1, length)
                    known = pair["block"], SortedLists(np.frombuffer(pair["ids"], np.int64), vectors)
                asked = np.frombuffer(pair["query_ids"], np.int64)
                queries = np.frombuffer(pair["queries"], np.int64).reshape(-1, length)
                places, ids, scores = known[1].search_all(queries, k, asked)
                columns = [np.full(len(places), pair["asked"]), places, asked[places], ids, scores]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["asked", "place", "query_id", "id", "score"])

    tasks = blocks.repartition(4 * parts, "block", "asked")
    found = tasks.mapInArrow(run, "asked bigint, place bigint, query_id bigint, id bigint, score bigint")
    best = Window.partitionBy("asked", "place").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
