"""The cleaning run: read, split, repair, correct, validate, impute, flag, profile, save.

The order is fixed: branch repair, item correction, formula validation,
the formula fill, then *either* the model fill (when at least 30 rows can
train it) *or* the branch-median fill, and finally the implausibility flag
on the result.  Rows are never dropped or deduplicated.

Intermediate results are written once to the run's folder in the shared
checkpoint location: the item corrections (so the lines join sees their
real size), the formula-filled sales (read by both model training and
prediction) and the cleaned sales and expenses (read by the summary, the
profiles, saving and loading).  That cuts the lineage and lets a lost
executor recompute from a copy rather than from the raw feed.  The fitted
model, or the medians, are saved in the same folder so that a later run can
reuse them; a saved run also writes its labelled quality scorecards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import imputation as I
from tillroll.operators import items as IT
from tillroll.operators import quality as Q
from tillroll.operators import records as REC
from tillroll.session import new_run_dir
from tillroll.operators.backtest import better_fallback, imputation_backtest
from tillroll.sources import landing as L
from tillroll.sources import sinks as S
from tillroll.sources import tables as TB
from tillroll.sources.dimensions import menu_dimension

CLEAN_SALE_COLUMNS = [
    "file_path",
    "seq",
    "record_id",
    "transaction_id",
    "branch_id",
    "branch_name",
    "branch_manager",
    "order_items_clean",
    "order_items_typo_fixed",
    "total_amount",
    "total_amount_imputed",
    "imputation_method",
    "imputation_flagged_implausible",
]


@dataclass
class CleaningResult:
    raw: DataFrame
    sales: DataFrame
    expenses: DataFrame
    validation: DataFrame
    profiles: DataFrame
    summary: DataFrame
    model_path: str | None
    medians_path: str | None
    corrections: DataFrame | None = None


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_profiles(raw: DataFrame, sales: DataFrame, expenses: DataFrame) -> DataFrame:
    """The branch scorecard of the raw records and of the cleaned ones, labelled."""
    cleaned = sales.select(*[c for c in raw.columns if c in sales.columns]).unionByName(
        expenses.select(*[c for c in raw.columns if c in expenses.columns]), allowMissingColumns=True
    )
    raw_profile = Q.branch_quality_profile(raw)
    cols = raw_profile.columns
    return raw_profile.select(F.lit("raw").alias("stage"), *cols).unionByName(
        Q.branch_quality_profile(cleaned).select(F.lit("cleaned").alias("stage"), *cols)
    )


def clean_records(
    raw: DataFrame,
    outlets: DataFrame,
    menu: DataFrame,
    work_dir: str,
    cutoff: float = IT.TYPO_CUTOFF,
    model=None,
    medians: tuple[DataFrame, DataFrame] | None = None,
    fallback: str = I.REGRESSION,
) -> CleaningResult:
    """Clean typed records (one run or one micro-batch).

    ``model`` (a fitted pipeline) or ``medians`` (as from
    :func:`tillroll.operators.imputation.median_totals`) may be supplied, so
    that a stream's micro-batches can share statistics fitted once; without
    them they are fitted on this run and saved under ``work_dir``, if the
    formula leaves any total missing.  ``fallback`` names what is fitted: the
    model (medians where it cannot be trained), the branch medians, or with
    ``"tested"`` the one that comes closer to the run's known totals.
    """
    sales, expenses = REC.split_record_types(raw)
    sales = REC.repair_branch_fields(sales, outlets)
    expenses = REC.repair_branch_fields(expenses, outlets).drop("branch_manager")
    corrections = _materialize(IT.name_corrections_of(sales, menu, cutoff), f"{work_dir}/item_corrections")
    sales = IT.clean_order_items(sales, menu, cutoff, corrections)
    validation = I.validate_formula(sales)
    filled = _materialize(I.impute_algebraic(sales), f"{work_dir}/formula_filled")

    model_path = medians_path = None
    complete = filled.where(F.col("total_amount").isNull()).isEmpty()
    fits = not complete and model is None and medians is None
    if fits and fallback == "tested":
        fallback = better_fallback(imputation_backtest(REC.sales_of(raw)))
    if fits and fallback == I.REGRESSION:
        model_path = f"{work_dir}/model"
        model = I.train_total_model(I.regression_training_set(filled), model_path=model_path)
        if model is None:
            model_path = None
    if complete:
        completed = filled
    elif model is not None:
        completed = I.apply_regression(filled, model)
    else:
        if medians is None:
            per_branch, overall = I.median_totals(filled)
            medians_path = f"{work_dir}/medians"
            medians = (
                _materialize(per_branch, f"{medians_path}/branch"),
                _materialize(overall, f"{medians_path}/overall"),
            )
        completed = I.impute_branch_median(filled, medians)
    # Written once: every later use (summary, profiles, saving, loading)
    # reads the same rows, and model predictions are not recomputed.
    cleaned = _materialize(I.flag_implausible(completed), f"{work_dir}/cleaned_sales")
    expenses = _materialize(expenses, f"{work_dir}/cleaned_expenses")

    summary = run_summary(raw, cleaned, validation)
    profiles = stage_profiles(raw, cleaned, expenses)
    return CleaningResult(
        raw, cleaned, expenses, validation, profiles, summary, model_path, medians_path, corrections
    )


def run_summary(raw: DataFrame, cleaned_sales: DataFrame, validation: DataFrame) -> DataFrame:
    """One row accounting for a run."""
    counts = raw.agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(F.col("record_type") == F.lit(REC.SALE)).alias("n_sales"),
        F.count_if(F.col("record_type") == F.lit(REC.EXPENSE)).alias("n_expenses"),
    )
    method = F.col("imputation_method")
    imputed = F.col("total_amount_imputed") == F.lit(True)
    fills = cleaned_sales.agg(
        F.count_if(F.col("order_items_typo_fixed")).alias("n_typo_fixed_orders"),
        F.count_if(imputed & (method == I.ALGEBRAIC)).alias("n_algebraic"),
        F.count_if(imputed & method.isin(I.REGRESSION, I.BRANCH_MEDIAN)).alias("n_fallback"),
        F.count_if(F.col("imputation_flagged_implausible")).alias("n_implausible"),
    )
    return counts.crossJoin(fills).crossJoin(validation.select("match_rate"))


def save_outputs(result: CleaningResult, folder: str) -> None:
    """Append the cleaned sales and expenses to CSV folders.

    The run's labelled quality scorecards (raw and cleaned), its summary and
    the profile of its raw expenses are written beside them.
    """
    S.append_csv(result.sales, f"{folder}/sales")
    S.append_csv(result.expenses, f"{folder}/expenses")
    result.profiles.write.mode("errorifexists").parquet(f"{folder}/quality_profiles")
    result.summary.write.mode("errorifexists").parquet(f"{folder}/summary")
    Q.expense_profile(result.raw).write.mode("errorifexists").parquet(f"{folder}/expense_profile")


def run_cleaning(
    spark: SparkSession,
    folder: str,
    cutoff: float = IT.TYPO_CUTOFF,
    save: bool = True,
    as_of=None,
    minutes: int | None = None,
    landing_root: str | None = None,
    fallback: str = I.REGRESSION,
) -> CleaningResult:
    """Clean every batch of the folder's landing area (or a recent window).

    The batches come from the folder's listing and flattened records, or,
    with ``landing_root``, from the JSON batch files under it, read with the
    fixed schema.  With ``minutes`` the run reads only the look-back window
    ending at ``as_of`` (UTC, by default now); otherwise it reads every file.
    """
    t = TB.Tables(spark, folder)
    if landing_root is None:
        listing, records = t.feed_files, t.feed_records
    else:
        files = L.batch_files(spark, landing_root)
        files = files if minutes is None else L.recent_files(files, as_of, minutes)
        listing, records = L.listing_of(files), L.records_of(files)
    if minutes is not None and landing_root is None:
        listing = L.recent_files(listing, as_of, minutes)
    raw = L.read_batches(listing, records)
    work_dir = new_run_dir(spark, "cleaning")
    result = clean_records(raw, t.outlets, menu_dimension(t.menu_catalog), work_dir, cutoff, fallback=fallback)
    if save:
        save_outputs(result, f"{work_dir}/output")
    return result


def clean_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned sales of a full run, saved to the run's folder."""
    return run_cleaning(spark, folder).sales.select(*CLEAN_SALE_COLUMNS)


def cleaning_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row account of a full cleaning run (nothing saved)."""
    return run_cleaning(spark, folder, save=False).summary
