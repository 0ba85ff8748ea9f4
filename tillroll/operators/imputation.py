"""Validation and recovery of sale totals.

The discount is a rate: ``total = subtotal * (1 - discount)``.  Recovery
runs cheapest first: the formula where subtotal and discount are known, then
either a random-forest model (when there are enough training rows) or the
branch median.  Every fill is marked, and implausible fills are flagged,
never dropped.

Statistics (medians, quartiles) are exact and computed without gathering
a group in one task (:mod:`tillroll.operators.quantiles`);
:func:`approx_subtotal_fence` offers the one-pass sketch instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import split_entries
from tillroll.operators.quantiles import exact_percentiles

ALGEBRAIC = "algebraic"
REGRESSION = "regression"
BRANCH_MEDIAN = "branch_median_fallback"
MIN_TRAINING_ROWS = 30
GROUPS_PER_COMBINATION = 4
FEATURES = ["branch_id", "order_channel", "payment_method"]



def _s() -> Column:
    return F.col("order_subtotal")


def _d() -> Column:
    return F.col("discount_applied")


def _t() -> Column:
    return F.col("total_amount")


def formula_total(subtotal: Column | None = None, discount: Column | None = None) -> Column:
    subtotal = _s() if subtotal is None else subtotal
    discount = _d() if discount is None else discount
    return subtotal * (F.lit(1.0) - discount)


def _checked() -> Column:
    return _s().isNotNull() & _d().isNotNull() & _t().isNotNull()


def _matches(tolerance: float) -> Column:
    return F.abs(formula_total() - _t()) <= F.lit(tolerance)


def validate_formula(sales: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """n_checked, n_match and match_rate of the discount formula."""
    n_checked = F.count_if(_checked())
    n_match = F.count_if(_checked() & _matches(tolerance))
    return sales.agg(
        n_checked.alias("n_checked"),
        n_match.alias("n_match"),
        F.coalesce(F.try_divide(n_match.cast("double"), n_checked.cast("double")), F.lit(0.0)).alias(
            "match_rate"
        ),
    )


def formula_mismatches(sales: DataFrame, tolerance: float = 0.01, n: int = 10) -> DataFrame:
    """The first ``n`` checked rows (by file, then position) that break the formula."""
    return (
        sales.filter(_checked() & ~_matches(tolerance))
        .select(
            "file_path",
            "seq",
            "record_id",
            "order_subtotal",
            "discount_applied",
            "total_amount",
            formula_total().alias("predicted_total"),
        )
        .orderBy("file_path", "seq")
        .limit(n)
    )


def formula_comparison(sales: DataFrame, n: int = 5) -> DataFrame:
    """Flat subtraction against the rate formula on the first discounted rows."""
    return (
        sales.filter(_checked() & (_d() > 0))
        .select(
            "file_path",
            "seq",
            "transaction_id",
            "order_subtotal",
            "discount_applied",
            "total_amount",
            (_s() - _d()).alias("naive_subtraction"),
            formula_total().alias("correct_multiplicative"),
        )
        .orderBy("file_path", "seq")
        .limit(n)
    )


def solve_missing_field(sales: DataFrame) -> DataFrame:
    """Solve the one missing money field from the other two.

    A zero divisor names the field but gives a null value; with none or
    several missing, both are null.
    """
    only_t = _t().isNull() & _s().isNotNull() & _d().isNotNull()
    only_s = _s().isNull() & _t().isNotNull() & _d().isNotNull()
    only_d = _d().isNull() & _s().isNotNull() & _t().isNotNull()
    field = (
        F.when(only_t, F.lit("total_amount"))
        .when(only_s, F.lit("order_subtotal"))
        .when(only_d, F.lit("discount_applied"))
    )
    value = (
        F.when(only_t, formula_total())
        .when(only_s, F.try_divide(_t(), F.lit(1.0) - _d()))
        .when(only_d, F.lit(1.0) - F.try_divide(_t(), _s()))
    )
    # Division of doubles by zero yields null under try_divide; keep it null.
    return sales.select("file_path", "seq", field.alias("solved_field"), value.alias("solved_value"))


def impute_algebraic(sales: DataFrame) -> DataFrame:
    """Fill missing totals from subtotal and discount and mark each fill."""
    fill = _t().isNull() & _s().isNotNull() & _d().isNotNull()
    return sales.withColumns(
        {
            "total_amount": F.when(fill, formula_total()).otherwise(_t()),
            "total_amount_imputed": fill,
            "imputation_method": F.when(fill, F.lit(ALGEBRAIC)),
        }
    )


def n_items() -> Column:
    """Number of non-blank comma-separated entries (quantities ignored)."""
    return F.size(split_entries(F.col("order_items"))).cast("int")


def regression_training_set(filled: DataFrame) -> DataFrame:
    """Training rows for the fallback model (after the formula fill).

    Rows with a total and all three categories; failed sales and formula
    fills included.
    """
    ready = _t().isNotNull()
    for c in FEATURES:
        ready = ready & F.col(c).isNotNull()
    return filled.filter(ready).select(
        "file_path", "seq", *FEATURES, n_items().alias("n_items"), "total_amount"
    )


def _forest_pipeline(num_trees: int = 200, max_depth: int = 8, seed: int = 42):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    indexed = [f"{c}_idx" for c in FEATURES]
    encoded = [f"{c}_vec" for c in FEATURES]
    return Pipeline(
        stages=[
            # Unseen categories get the extra "unknown" index, which the
            # encoder drops: an all-zero vector, i.e. the category is ignored.
            StringIndexer(inputCols=FEATURES, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True),
            VectorAssembler(inputCols=[*encoded, "n_items_d"], outputCol="features"),
            RandomForestRegressor(
                featuresCol="features",
                labelCol="total_amount",
                weightCol="weight",
                numTrees=num_trees,
                maxDepth=max_depth,
                seed=seed,
                featureSubsetStrategy="all",
                subsamplingRate=1.0,
                bootstrap=True,
            ),
        ]
    )


def _model_input(df: DataFrame) -> DataFrame:
    return df.withColumn("n_items_d", F.col("n_items").cast("double"))


def train_total_model(training: DataFrame, min_rows: int = MIN_TRAINING_ROWS, model_path: str | None = None):
    """Fit the fallback forest; None when there are fewer than ``min_rows`` rows.

    All features are categories or small counts, so rows with equal features
    are folded first: a few groups of each combination, with their mean total
    and their number as weight.  Every row counts, and the fit no longer grows
    with the rows.  Several groups keep the trees' bootstrap samples varied.

    The forest makes one pass over its input per tree level, so the input
    is spread over at least as many partitions as the cluster has cores
    (a small training set otherwise trains on one core) and kept in memory
    for the fit.  With ``model_path`` the fitted pipeline is saved there, so
    a later run (or a stream's micro-batch) can reuse it.
    """
    from pyspark import StorageLevel

    training = training.select(*FEATURES, "n_items", "total_amount")
    if training.limit(min_rows).count() < min_rows:
        return None
    group = F.pmod(F.xxhash64("total_amount"), F.lit(GROUPS_PER_COMBINATION))
    folded = training.groupBy(*FEATURES, "n_items", group.alias("_group")).agg(
        F.avg("total_amount").alias("total_amount"), F.count(F.lit(1)).cast("double").alias("weight")
    )
    data = _model_input(folded)
    cores = data.sparkSession.sparkContext.defaultParallelism
    if data.rdd.getNumPartitions() < cores:
        data = data.repartition(cores)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = _forest_pipeline().fit(data)
    finally:
        data.unpersist()
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def load_total_model(model_path: str):
    from pyspark.ml import PipelineModel

    return PipelineModel.load(model_path)


def impute_regression(filled: DataFrame, model) -> DataFrame:
    """Predict the totals still missing after the formula fill."""
    todo = filled.filter(_t().isNull()).withColumn("n_items", n_items())
    scored = model.transform(_model_input(todo))
    return scored.select(
        *[c for c in filled.columns if c not in ("total_amount", "total_amount_imputed", "imputation_method")],
        F.col("prediction").alias("total_amount"),
        F.lit(True).alias("total_amount_imputed"),
        F.lit(REGRESSION).alias("imputation_method"),
    ).select(*filled.columns)


def apply_regression(filled: DataFrame, model) -> DataFrame:
    """All rows, with the missing totals predicted by ``model``."""
    return filled.filter(_t().isNotNull()).unionByName(impute_regression(filled, model))


def median_totals(filled: DataFrame, known: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(per-branch medians, one-row overall median) of known totals.

    ``known`` selects the rows that count (default: total not null).  The
    medians are exact (see :mod:`tillroll.operators.quantiles`) and never
    gather a branch's totals in one task.
    """
    cond = _t().isNotNull() if known is None else (known & _t().isNotNull())
    base = filled.filter(cond).select("branch_id", "total_amount")
    per_branch = exact_percentiles(
        base.filter(F.col("branch_id").isNotNull()), "total_amount", [0.5], by=["branch_id"]
    ).select("branch_id", F.col("q").alias("_branch_median"))
    overall = exact_percentiles(base, "total_amount", [0.5]).select(F.col("q").alias("_overall_median"))
    return per_branch, overall


def impute_branch_median(
    filled: DataFrame, medians: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Fill totals still missing with the branch median, else the overall one.

    Known totals include the formula fills.  Without any known total the
    row stays null and unmarked.  ``medians`` may be supplied (for example
    from an earlier run) as returned by :func:`median_totals`.
    """
    per_branch, overall = medians if medians is not None else median_totals(filled)
    # One row a branch, so the sales stay where they are.
    joined = filled.join(F.broadcast(per_branch), "branch_id", "left").crossJoin(F.broadcast(overall))
    m = F.coalesce(F.col("_branch_median"), F.col("_overall_median"))
    fill = _t().isNull() & m.isNotNull()
    return joined.withColumns(
        {
            "total_amount": F.when(fill, m).otherwise(_t()),
            "total_amount_imputed": F.when(fill, F.lit(True)).otherwise(F.col("total_amount_imputed")),
            "imputation_method": F.when(fill, F.lit(BRANCH_MEDIAN)).otherwise(F.col("imputation_method")),
        }
    ).select(*filled.columns)


def flag_implausible(df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Add ``imputation_flagged_implausible`` to imputed rows that look wrong.

    Flagged: an imputed total below zero; above the subtotal by more than
    the tolerance; or, without a subtotal, above three times or below a
    third of the branch median (else overall median) of observed totals.
    """
    imputed = F.col("total_amount_imputed") == F.lit(True)
    per_branch, overall = median_totals(df, known=~F.coalesce(imputed, F.lit(False)))
    # One row a branch, so the sales stay where they are.
    joined = df.join(F.broadcast(per_branch), "branch_id", "left").crossJoin(F.broadcast(overall))
    m = F.coalesce(F.col("_branch_median"), F.col("_overall_median"))
    odd = (
        (_t() < 0)
        | (_s().isNotNull() & (_t() > _s() + F.lit(tolerance)))
        | (_s().isNull() & ((_t() > m * 3) | (_t() < m / 3)))
    )
    flagged = F.coalesce(imputed & F.coalesce(odd, F.lit(False)), F.lit(False))
    return joined.withColumn("imputation_flagged_implausible", flagged).select(
        *df.columns, "imputation_flagged_implausible"
    )


def subtotal_fence(sales: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """One row: q1, q3, fence and maximum of the non-null subtotals.

    fence = q3 + 3 * (q3 - q1), or the maximum when q3 == q1.  Exact
    quartiles interpolate at (n - 1) * p; the approximate ones come from
    Spark's quantile sketch, with rank error at most n / accuracy.
    """
    if approximate:
        base = sales.filter(_s().isNotNull())
        q = F.percentile_approx("order_subtotal", F.array(F.lit(0.25), F.lit(0.75)), accuracy)
        stats = base.agg(q.alias("_q"), F.max("order_subtotal").alias("max_subtotal")).select(
            F.col("_q")[0].cast("double").alias("_q1"), F.col("_q")[1].cast("double").alias("_q3"), "max_subtotal"
        )
    else:
        stats = exact_percentiles(sales, "order_subtotal", [0.25, 0.75], accuracy=accuracy).agg(
            F.max(F.when(F.col("_i") == 0, F.col("q"))).alias("_q1"),
            F.max(F.when(F.col("_i") == 1, F.col("q"))).alias("_q3"),
            F.max("max").alias("max_subtotal"),
        )
    q1, q3 = F.col("_q1"), F.col("_q3")
    return stats.select(
        q1.alias("q1"),
        q3.alias("q3"),
        F.when(q3 == q1, F.col("max_subtotal")).otherwise(q3 + F.lit(3.0) * (q3 - q1)).alias("fence"),
        "max_subtotal",
    )


def subtotal_anomalies(sales: DataFrame) -> DataFrame:
    """Sales with a non-positive subtotal or one above the outlier fence."""
    fence = subtotal_fence(sales).select("fence")
    anomaly = F.when(_s() <= 0, F.lit("non_positive")).when(_s() > F.col("fence"), F.lit("implausibly_large"))
    return (
        sales.crossJoin(F.broadcast(fence))
        .select("file_path", "seq", "order_subtotal", anomaly.alias("anomaly"), F.bround("fence", 2).alias("fence"))
        .filter(F.col("anomaly").isNotNull())
    )


def approx_subtotal_fence(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The fence from approximate quartiles, with the count of subtotals above it."""
    fence = subtotal_fence(sales, approximate=True, accuracy=accuracy)
    over = sales.crossJoin(F.broadcast(fence.select("fence"))).agg(
        F.count_if(_s() > F.col("fence")).alias("n_over")
    )
    return fence.select("q1", "q3", "fence").crossJoin(over)
