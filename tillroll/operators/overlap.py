"""Pairs of batch files that deliver mostly the same records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_overlap(records: DataFrame) -> DataFrame:
    """(file_a, file_b, n_a, n_b, n_shared, overlap) of files that share over half of the smaller one's record ids.

    A file's ids are ordered by the number of files that hold them.  Two files
    that share more than half of the smaller one's ids have one among the first
    half of these, rounded up.  So only that half, mostly ids of a single file,
    looks for partners, and only the partners found are compared in full.
    """
    ids = records.select("file_path", "record_id").distinct()
    sizes = ids.groupBy("file_path").agg(F.count("*").alias("n"))
    spread = ids.groupBy("record_id").agg(F.count("*").alias("files"))
    by_rarity = Window.partitionBy("file_path").orderBy("files", "record_id")
    ranked = ids.join(spread, "record_id").join(sizes, "file_path").withColumn("place", F.row_number().over(by_rarity))
    shared = ranked.where("files > 1")

    small = shared.where("place <= ceil(n / 2)").select("record_id", F.col("file_path").alias("small"), F.col("n").alias("n_small"))
    large = shared.select("record_id", F.col("file_path").alias("large"), F.col("n").alias("n_large"))
    fits = (F.col("n_small") < F.col("n_large")) | ((F.col("n_small") == F.col("n_large")) & (F.col("small") < F.col("large")))
    # Of two files of one size either half would do; the one with the smaller path looks.
    partners = small.join(large, "record_id").where(fits).select("small", "large", "n_small", "n_large").distinct()

    held = shared.select("record_id", "file_path")
    both = partners.join(held.withColumnRenamed("file_path", "small"), "small").join(held.withColumnRenamed("file_path", "large"), ["large", "record_id"])
    counted = both.groupBy("small", "large", "n_small", "n_large").agg(F.count("*").alias("n_shared")).where("2 * n_shared > n_small")
    first = F.col("small") < F.col("large")
    pick = lambda a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    return counted.select(
        F.least("small", "large").alias("file_a"),
        F.greatest("small", "large").alias("file_b"),
        pick("n_small", "n_large").alias("n_a"),
        pick("n_large", "n_small").alias("n_b"),
        "n_shared",
        (F.col("n_shared") / F.col("n_small")).alias("overlap"),
    )
