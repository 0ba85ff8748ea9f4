"""Approximate nearest neighbours by NN-descent and greedy graph search.

A neighbour graph starts from random projection trees: each tree deals the
vectors into leaves of bounded size, and vectors of a leaf propose each other.
Then neighbours of neighbours are joined: every node gathers the vectors that
list it and those it lists, and proposes them to one another; each vector keeps
its best.  This repeats until few lists change.  A query searches the graph
greedily from its entry points: it is sent to the nodes it holds as nearest
but has not visited, sees their neighbours, and goes on from the best of them.

Nearness is the inner product.  The graph holds one vector for all identical
ones.  The trees are fitted on a bounded sample; every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import sorted_groups, stored
from tillroll.llm.topk import usable

#: Rows from which the split points of the trees are taken.
SAMPLE_ROWS = 20_000
LEAF_ROWS = 2_048
TREES = 20
NEIGHBOURS = 32
#: A node with more visitors than this handles them in groups of this size.
GATHERED = 512

_PROPOSAL = "id bigint, near binary, scores binary"


def _fit_trees(sample: np.ndarray, rows: int, trees: int, leaf: int) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """Per tree and level: a direction, and the split point of every branch."""
    numbers, depth = np.random.default_rng(7), max(0, int(np.ceil(np.log2(max(rows, 1) / leaf))))
    depth = min(depth, int(np.log2(max(len(sample), 1))))
    fitted = []
    for _ in range(trees):
        branch, levels = np.zeros(len(sample), np.int64), []
        for level in range(depth):
            direction = numbers.standard_normal(sample.shape[1]).astype(np.float32)
            along = sample @ direction
            cuts = np.array([np.median(along[branch == b]) if (branch == b).any() else 0 for b in range(2**level)], np.float32)
            branch = branch * 2 + (along > cuts[branch])
            levels.append((direction, cuts))
        fitted.append(levels)
    return fitted


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors stored as half-precision bytes, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1).astype(np.float32)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k greatest entries of each row."""
    return np.argpartition(scores, scores.shape[1] - k, 1)[:, -k:] if k < scores.shape[1] else np.tile(np.arange(scores.shape[1]), (len(scores), 1))


def _proposals(
    seekers: np.ndarray, seeker_vectors: np.ndarray, floors: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Up to k of ``ids`` that beat a seeker's floor, itself excluded, packed."""
    for at in range(0, len(seekers), 1024):
        own = seekers[at : at + 1024]
        scores = seeker_vectors[at : at + 1024] @ vectors.T
        scores[own[:, None] == ids[None, :]] = -np.inf
        chosen = _best(scores, min(k, len(ids)))
        values = np.take_along_axis(scores, chosen, 1).astype(np.float32)
        good = values > floors[at : at + 1024, None]
        rows = np.flatnonzero(good.any(1))
        near = [ids[chosen[i][good[i]]].tobytes() for i in rows]
        columns = [pa.array(own[rows]), pa.array(near, pa.binary()), pa.array([values[i][good[i]].tobytes() for i in rows], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "near", "scores"])


def _merged(proposals: DataFrame, k: int, parts: int, carried: bool = False) -> DataFrame:
    """(id, near, changed): the best k over all proposals to an id, best first.

    With ``carried``, a proposal whose ``old`` is true is the present list.
    """

    def handle(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids = table.column("id").to_numpy()[starts[:-1]]
        near, scores, old = (table.column(c).to_pylist() for c in ("near", "scores", "old"))
        lists, values, changed = [], [], []
        for a, b in zip(starts, starts[1:], strict=False):
            all_near = np.frombuffer(b"".join(near[a:b]), np.int64)
            all_scores = np.frombuffer(b"".join(scores[a:b]), np.float32)
            all_near, first = np.unique(all_near[np.isfinite(all_scores)], return_index=True)
            all_scores = all_scores[np.isfinite(all_scores)][first]
            order = np.argsort(-all_scores, kind="stable")[:k]
            lists.append(all_near[order].tobytes())
            values.append(all_scores[order].tobytes())
            before = np.concatenate([np.frombuffer(near[i], np.int64) for i in range(a, b) if old[i]] or [np.empty(0, np.int64)])
            changed.append(int(len(order) - np.isin(all_near[order], before).sum()))
        columns = [pa.array(ids), pa.array(lists, pa.binary()), pa.array(values, pa.binary()), pa.array(changed, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "near", "scores", "changed"])

    rows = proposals if carried else proposals.withColumn("old", F.lit(False))
    rows = rows.repartition(parts, "id").sortWithinPartitions("id")
    return rows.mapInArrow(lambda batches: sorted_groups(batches, "id", handle), f"{_PROPOSAL}, changed int")


def _from_trees(vectors: DataFrame, rows: int, k: int, parts: int) -> DataFrame:
    """Proposals among the vectors of each tree leaf."""
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003).limit(SAMPLE_ROWS).toPandas()
    if sample.empty:
        sample = vectors.limit(1).toPandas()
    trees = _fit_trees(_matrix(pa.array(sample["vector"], pa.binary())), rows, TREES, LEAF_ROWS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column(1))
            for t, levels in enumerate(trees):
                branch = np.ones(len(matrix), np.int64)
                for level, (direction, cuts) in enumerate(levels):
                    branch = branch * 2 + (matrix @ direction > cuts[branch - 2**level])
                yield pa.RecordBatch.from_arrays([pa.array(branch * TREES + t), *batch.columns], ["leaf", "id", "vector"])

    def handle(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, matrix = table.column("id").to_numpy(), _matrix(table.column("vector").combine_chunks())
        for a, b in zip(starts, starts[1:], strict=False):
            for c in range(a, b, 2 * LEAF_ROWS):
                part = slice(c, min(b, c + 2 * LEAF_ROWS))
                none = np.full(len(ids[part]), -np.inf, np.float32)
                yield from _proposals(ids[part], matrix[part], none, ids[part], matrix[part], k)

    leaves = vectors.mapInArrow(deal, "leaf bigint, id bigint, vector binary")
    leaves = leaves.repartition(parts, "leaf").sortWithinPartitions("leaf")
    return leaves.mapInArrow(lambda batches: sorted_groups(batches, "leaf", handle), _PROPOSAL)


def _links(graph: DataFrame) -> DataFrame:
    """(id, other) for every entry of the neighbour lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.frombuffer(x, np.int64) for x in batch.column(1).to_pylist()]
            ids = np.repeat(batch.column(0).to_numpy(), [len(x) for x in lists])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(lists))], ["id", "other"])

    return graph.select("id", "near").mapInArrow(run, "id bigint, other bigint")


def _runs(visits: DataFrame) -> DataFrame:
    """(node, runs) of the nodes with more visitors than one group takes."""
    busy = visits.groupBy("node").count().where(F.col("count") > GATHERED)
    return busy.select("node", F.ceil(F.col("count") / GATHERED).alias("runs"))


def _in_run(run: Column) -> Column:
    """The name of one of a busy node's groups; other nodes keep theirs."""
    return F.when(F.col("runs").isNull(), F.col("node")).otherwise(F.xxhash64("node", run))


def _spread(visits: DataFrame, runs: DataFrame) -> DataFrame:
    """(node, id) rows with the visitors of busy nodes dealt over their groups."""
    dealt = F.pmod(F.xxhash64("id"), F.col("runs"))
    return visits.join(runs, "node", "left").select(_in_run(dealt).alias("node"), "id")


def _meet(visits: DataFrame, k: int, parts: int, all_seek: bool) -> DataFrame:
    """Proposals among the vectors that gather at a node.

    ``visits`` are rows (node, seeks, id, vector, floor).  If ``all_seek``, everyone
    proposes to everyone; else only those that seek get proposals, of the rest.
    """

    def handle(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, seeks, floors = (table.column(c).to_numpy() for c in ("id", "seeks", "floor"))
        matrix = _matrix(table.column("vector").combine_chunks())
        for a, b in zip(starts, starts[1:], strict=False):
            for c in range(a, b, GATHERED) if all_seek else [a]:
                here = np.arange(c, min(b, c + GATHERED) if all_seek else b)
                asking, known = (here, here) if all_seek else (here[seeks[here]], here[~seeks[here]])
                if len(asking) and len(known) > all_seek:
                    yield from _proposals(ids[asking], matrix[asking], floors[asking], ids[known], matrix[known], k)

    rows = visits.repartition(parts, "node").sortWithinPartitions("node")
    return rows.mapInArrow(lambda batches: sorted_groups(batches, "node", handle), _PROPOSAL)


def _with_floor(vectors: DataFrame, lists: DataFrame, size: int) -> DataFrame:
    """(id, vector, floor): the score that a new entry of a full list must beat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.frombuffer(x, np.float32) for x in batch.column(1).to_pylist()]
            floors = pa.array([float(x[-1]) if len(x) >= size else -np.inf for x in scores], pa.float32())
            yield pa.RecordBatch.from_arrays([batch.column(0), floors], ["id", "floor"])

    return vectors.select("id", "vector").join(lists.select("id", "scores").mapInArrow(run, "id bigint, floor float"), "id")


def build_graph(vectors: DataFrame, k: int = NEIGHBOURS, rounds: int = 6, settled: float = 0.05) -> DataFrame:
    """(id, near, scores, changed): the k nearest of every (id, vector) row.

    Ends after ``rounds`` joins, or when less than a share ``settled`` of all
    entries changed in one.
    """
    rows = vectors.count()
    parts = max(12, rows * k // 200_000)
    graph = stored(_merged(_from_trees(vectors, rows, k, parts), k, parts), "graph")
    for _ in range(rounds):
        links, known = _links(graph), stored(_with_floor(vectors, graph, k), "graph-vectors")
        there_and_back = links.select(F.col("other").alias("node"), "id").union(links.select(F.col("id").alias("node"), F.col("other").alias("id")))
        visits = _spread(there_and_back, _runs(there_and_back)).join(known, "id").withColumn("seeks", F.lit(True))
        found = _meet(visits, 12, parts, True).withColumn("old", F.lit(False))
        present = graph.select("id", "near", "scores").withColumn("old", F.lit(True))
        graph = stored(_merged(found.union(present), k, parts, True), "graph")
        if (graph.agg(F.sum("changed")).first()[0] or 0) <= settled * rows * k:
            break
    return graph


def search_graph(queries: DataFrame, graph: DataFrame, vectors: DataFrame, k: int, beam: int = 64, rounds: int = 3) -> DataFrame:
    """(id, near, scores): greedy search for (id, vector, near, scores) rows.

    ``near`` holds a query's entry points.  In each round a query visits the
    nodes of its beam that it has not visited, and keeps the ``beam`` best.
    """
    parts = max(12, vectors.count() * k // 200_000)
    listed = _links(graph).join(vectors.withColumnRenamed("id", "other"), "other")
    listed = stored(listed.select(F.col("id").alias("node"), F.lit(False).alias("seeks"), F.col("other").alias("id"), "vector", F.lit(0.0).cast("float").alias("floor")), "graph-lists")
    state, visited = queries.select("id", "near", "scores"), None
    for _ in range(rounds):
        front = _links(state).select("id", F.col("other").alias("node"))
        front = stored(front if visited is None else front.join(visited, ["id", "node"], "left_anti"), "graph-front")
        if front.isEmpty():
            break
        visited = front if visited is None else visited.union(front)
        # Every group of a busy node gets the node's own list.
        runs = stored(_runs(front), "graph-busy")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("runs", F.lit(1)).cast("long") - 1))
        lists = listed.join(runs, "node", "left").withColumn("_run", every).withColumn("node", _in_run(F.col("_run"))).select(listed.columns)
        asking = _spread(front, runs).join(_with_floor(queries, state, beam), "id").select("node", F.lit(True).alias("seeks"), "id", "vector", "floor")
        found = _meet(lists.union(asking), 12, parts, False)
        state = stored(_merged(found.union(state.select("id", "near", "scores")), beam, parts), "graph-state").select("id", "near", "scores")
    return state


def nearest(df: DataFrame, key: str, vector: str, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, ``key``, score): about the k nearest others of queries.

    Scores are inner products of the original vectors in double precision;
    equal scores rank by key.  Null, empty and zero vectors and those with null
    or non-finite components take no part.  All vectors need one length.
    Fewer than k candidates give fewer rows.  Rows equal in key and vector count
    once; a key with several vectors is ranked for each of them.
    """
    value = F.transform(F.col(f"`{vector}`"), lambda x: x.cast("double"))
    rows = df.where(usable(F.col(f"`{vector}`")) & F.exists(F.col(f"`{vector}`"), lambda x: x != 0) & F.col(f"`{key}`").isNotNull())
    rows = rows.select(F.col(f"`{key}`").cast("long").alias("id"), value.alias("v"), is_query.alias("asks"))
    # A node of the graph stands for all identical vectors; their k + 1 smallest keys can be results.
    digest = rows.withColumn("_digest", F.xxhash64("v"))
    same = Window.partitionBy("_digest").orderBy("id")
    keys = digest.select("_digest", "id").distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    firsts = stored(keys.join(digest.groupBy("_digest").agg(F.first("v").alias("v")), "_digest"), "nearest-vectors")
    heads = firsts.where("n = 1").select(F.col("_digest").alias("id"), "v")

    # One common factor keeps the order of all scores, and brings the values into the range of half precision.
    peak = heads.agg(F.max(F.array_max(F.transform("v", lambda x: F.abs(x))))).first()[0] or 1.0

    def halved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1).to_pylist()
            packed = [(np.array(x) / peak * 1e4).astype(np.float16).tobytes() for x in lists]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "vector"])

    vectors = stored(heads.mapInArrow(halved, "id bigint, vector binary"), "nearest-halves")
    if vectors.isEmpty():
        return df.sparkSession.createDataFrame([], f"query_id bigint, rank int, {key} bigint, score double")
    graph = build_graph(vectors)
    asks = stored(digest.where("asks").select(F.col("id").alias("query_id"), "_digest", F.col("v").alias("q")).distinct(), "nearest-queries")
    asked = asks.select(F.col("_digest").alias("id")).distinct()
    entry = graph.join(asked, "id", "left_semi").join(vectors, "id")
    found = _links(search_graph(entry, graph, vectors, k)).union(asked.select("id", F.col("id").alias("other")))

    # Back from nodes to rows, with exact scores.
    pairs = asks.join(found.select(F.col("id").alias("_digest"), F.col("other").alias("near_digest")), "_digest")
    candidates = firsts.select(F.col("_digest").alias("near_digest"), "id", "v")
    scored = pairs.join(candidates, "near_digest").where("id != query_id")
    score = F.aggregate(F.zip_with("q", "v", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    best = Window.partitionBy("query_id", "_digest").orderBy(F.desc("score"), "id")
    ranked = scored.select("query_id", "_digest", "id", score.alias("score")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
