"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    This cuts the lineage, survives lost executors and gives Spark the real
    size of the result for its later join decisions.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hand_back() -> None:
    """Give the system what Arrow keeps for later batches: a worker lives on after its task, beside others."""
    pa.default_memory_pool().release_unused()


def column(name: str) -> Column:
    """A column by its exact name, dots and quotes included."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_fields(df: DataFrame, made: Column, fields: list[str]) -> DataFrame:
    """``df`` with the fields of a struct column that is worked out once.

    Existing columns with the fields' names are replaced; all others keep
    their values, whatever they are called.
    """
    gone = {c.lower() for c in fields}
    kept = [column(c) for c in df.columns if c.lower() not in gone]
    free = "_" * (1 + max(map(len, df.columns)))
    return df.select(*kept, made.alias(free)).select(*kept, *[F.col(free).getField(f).alias(f) for f in fields])


def row_digest(df: DataFrame) -> Column:
    """A 64-bit hash over all hashable columns of a row."""
    usable = [F.col(f"`{f.name}`") for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    return F.xxhash64(*usable)


def sorted_groups(
    batches: Iterator[pa.RecordBatch], key: str, handle: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]]
) -> Iterator[pa.RecordBatch]:
    """Feed whole key groups of a key-sorted partition to ``handle``.

    ``handle`` gets a table that holds only complete groups, and the row
    offsets at which they start (with the row count as last entry).  Only
    the rows of the latest, still open group wait for the next batch.
    """
    waiting: list[pa.RecordBatch] = []

    def emit(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts).combine_chunks()
        if table.num_rows:
            keys = table.column(key).to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            yield from handle(table, starts)

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1], side="left"))
        if last == 0 and waiting and waiting[-1].column(batch.schema.get_field_index(key))[-1].as_py() == keys[-1]:
            waiting.append(batch)
            continue
        yield from emit([*waiting, batch.slice(0, last)])
        waiting = [batch.slice(last)]
    if waiting:
        yield from emit(waiting)
