"""Jobs over the raw feed of a data folder.

The folder holds the landing-area listing (``feed_files``) and the records
flattened from it (``feed_records``), plus the branch registry and the menu.
Each job takes a session and the folder and returns a DataFrame.  The
``*_SQL`` constants restate a job in plain SQL over the tables registered
under their own names; the test suite runs them in DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import backtest as B
from tillroll.operators import imputation as I
from tillroll.operators import items as IT
from tillroll.operators import quality as Q
from tillroll.operators import records as REC
from tillroll.operators import overlap as O
from tillroll.sources import landing as L
from tillroll.sources import tables as T
from tillroll.sources.dimensions import menu_dimension


def _t(spark: SparkSession, folder: str) -> T.Tables:
    return T.Tables(spark, folder)


def typed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """All flattened records, typed."""
    return L.typed_records(_t(spark, folder).feed_records)


def feed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records tagged exactly SALE, repeats included."""
    return REC.sales_of(typed_feed(spark, folder))


def _menu(spark: SparkSession, folder: str) -> DataFrame:
    return menu_dimension(_t(spark, folder).menu_catalog)


# Typed SALE rows in SQL: times parse only from ISO-8601 with an offset.
_TS = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})') THEN try_cast({c} AS TIMESTAMPTZ) END"
SALES_SQL_VIEW = f"""
SELECT file_path, seq, record_id, record_type, batch_id, branch_id, branch_name, branch_manager,
       transaction_id, membership_id, order_channel, order_items, order_subtotal, discount_applied,
       total_amount, payment_method, transaction_status, order_source,
       {_TS.format(c='customer_arrival_time')} AS customer_arrival_time,
       {_TS.format(c='customer_departure_time')} AS customer_departure_time
FROM feed_records WHERE record_type = 'SALE'
"""

# ------------------------------------------------------------------ reading


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return L.read_batches(t.feed_files, t.feed_records)


_TYPED_COLUMNS = f"""
r.file_path, r.seq, r.record_id, r.record_type, r.batch_id, r.branch_id, r.branch_name, r.branch_manager,
r.transaction_id, r.membership_id, r.order_channel, r.order_items, r.order_subtotal, r.discount_applied,
r.total_amount, r.payment_method, r.transaction_status, r.order_source,
{_TS.format(c='r.customer_arrival_time')} AS customer_arrival_time,
{_TS.format(c='r.customer_departure_time')} AS customer_departure_time,
{_TS.format(c='r.ingested_at')} AS ingested_at,
r.expense_category, r.amount, r.currency, r.raised_by, r.approved_by, r.paid_by, r.approval_status,
CASE WHEN regexp_full_match(r.expense_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(r.expense_date AS DATE) END AS expense_date
"""

READ_BATCHES_SQL = f"""
SELECT {_TYPED_COLUMNS} FROM feed_records r
WHERE r.file_path IN (SELECT file_path FROM feed_files WHERE records_present)
"""


def batch_provenance(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return L.batch_provenance(t.feed_files, t.feed_records)


BATCH_PROVENANCE_SQL = """
SELECT f.file_path, f.batch_id, f.modified_at,
       CASE WHEN f.records_present THEN coalesce(c.n, 0) ELSE 0 END AS n_records
FROM feed_files f LEFT JOIN (SELECT file_path, count(*) AS n FROM feed_records GROUP BY 1) c USING (file_path)
"""


def _latest_modification(listing: DataFrame):
    """The listing's latest modification time in UTC (one scalar)."""
    micros = listing.agg(F.unix_micros(F.max("modified_at"))).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def read_recent_batches(spark: SparkSession, folder: str, as_of=None, minutes: int = 1440) -> DataFrame:
    """Records of the look-back window ending at ``as_of``.

    Without ``as_of`` the window ends at the listing's latest modification
    time, so a replay over an old landing area still sees its last day.
    """
    t = _t(spark, folder)
    listing = t.feed_files
    if as_of is None:
        as_of = _latest_modification(listing)
    return L.read_recent_batches(listing, t.feed_records, as_of, minutes).select(
        "file_path", "seq", "record_id", "record_type", "modified_at"
    )


def read_batches_since(spark: SparkSession, folder: str, since=None) -> DataFrame:
    """Records of files modified at or after ``since``.

    Without ``since`` the instant is seven days before the listing's latest
    modification time.
    """
    t = _t(spark, folder)
    listing = t.feed_files
    if since is None:
        latest = _latest_modification(listing)
        since = latest - dt.timedelta(days=7) if latest is not None else dt.datetime(1970, 1, 1)
    return L.read_batches_since(listing, t.feed_records, since).select(
        "file_path", "seq", "record_id", "record_type", "modified_at"
    )


def files_missed_by_lookback(spark: SparkSession, folder: str, minutes: int = 1440) -> DataFrame:
    """Files uploaded too late for every hourly look-back run, with their record counts."""
    t = _t(spark, folder)
    return L.batch_provenance(L.files_missed_by_lookback(t.feed_files, minutes), t.feed_records).select(
        "file_path", "batch_id", "modified_at", "n_records"
    )


# Every run that could take a file is tried: those up to two days after its modification or its partition's day.
FILES_MISSED_BY_LOOKBACK_SQL = f"""
WITH f AS (SELECT *, timezone('UTC', modified_at) AS m, make_date(year, month, day) AS part FROM feed_files),
runs AS (
    SELECT file_path, m, part, unnest(generate_series(date_trunc('hour', greatest(m, part)), greatest(m, part) + INTERVAL 2 DAY, INTERVAL 1 HOUR)) AS run
    FROM f),
taken AS (
    SELECT DISTINCT file_path FROM runs
    WHERE m <= run AND m >= run - INTERVAL 1440 MINUTE
      AND part BETWEEN CAST(run - INTERVAL 1440 MINUTE AS DATE) AND CAST(run AS DATE))
SELECT file_path, batch_id, modified_at, n_records FROM ({BATCH_PROVENANCE_SQL}) WHERE file_path NOT IN (FROM taken)
"""


# ------------------------------------------------------------------ splitting and repair


READ_RECENT_BATCHES_SQL = """
WITH w AS (SELECT max(modified_at) AS as_of, max(modified_at) - INTERVAL 1440 MINUTE AS cutoff FROM feed_files)
SELECT r.file_path, r.seq, r.record_id, r.record_type, f.modified_at
FROM feed_records r JOIN feed_files f USING (file_path), w
WHERE f.records_present AND f.modified_at >= w.cutoff
  AND make_date(f.year, f.month, f.day) >= CAST(timezone('UTC', w.cutoff) AS DATE)
  AND make_date(f.year, f.month, f.day) <= CAST(timezone('UTC', w.as_of) AS DATE)
"""

READ_BATCHES_SINCE_SQL = """
SELECT r.file_path, r.seq, r.record_id, r.record_type, f.modified_at
FROM feed_records r JOIN feed_files f USING (file_path)
WHERE f.records_present AND f.modified_at >= (SELECT max(modified_at) - INTERVAL 7 DAY FROM feed_files)
"""


def split_record_types(spark: SparkSession, folder: str) -> DataFrame:
    return REC.split_identities(typed_feed(spark, folder))


SPLIT_RECORD_TYPES_SQL = """
SELECT file_path, seq, record_id, record_type AS kind FROM feed_records
WHERE record_type IN ('SALE', 'EXPENSE')
"""


def drop_empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    raw = _t(spark, folder).feed_records
    return REC.drop_empty_columns(REC.sales_of(raw))


DROP_EMPTY_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) > 0 AS kept FROM feed_records WHERE record_type = 'SALE'"
    for c in ["file_path", "seq", *L.RECORD_FIELDS]
)


def repair_branch_fields(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    rows = REC.sale_or_expense(t.feed_records)
    return REC.repair_branch_fields(rows, t.outlets).select(
        "file_path", "seq", "record_id", "record_type", "branch_id", "branch_name", "branch_manager"
    )


REPAIR_BRANCH_FIELDS_SQL = """
SELECT r.file_path, r.seq, r.record_id, r.record_type, r.branch_id, o.branch_name,
       CASE WHEN r.record_type = 'SALE' THEN o.branch_manager END AS branch_manager
FROM feed_records r LEFT JOIN outlets o ON r.branch_id = o.branch_id
WHERE r.record_type IN ('SALE', 'EXPENSE')
"""


def unresolved_branches(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return REC.unresolved_branches(t.feed_records, t.outlets)


UNRESOLVED_BRANCHES_SQL = """
SELECT branch_id, count(*) AS n_records FROM feed_records
WHERE record_type IN ('SALE', 'EXPENSE') AND branch_id IS NOT NULL
  AND branch_id NOT IN (SELECT branch_id FROM outlets)
GROUP BY branch_id
"""


def record_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return REC.record_type_mix(_t(spark, folder).feed_records)


RECORD_TYPE_MIX_SQL = """
SELECT record_type, count(*) AS n, count(*) / (SELECT count(*) FROM feed_records)::DOUBLE AS share
FROM feed_records GROUP BY record_type
"""


def repair_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sale rows without a branch name, before and after repair (one pass)."""
    t = _t(spark, folder)
    sales = REC.sales_of(t.feed_records).select("record_type", "branch_id", F.col("branch_name").alias("_before"))
    repaired = REC.repair_branch_fields(sales, t.outlets)
    return repaired.agg(Q.null_share("_before").alias("before"), Q.null_share("branch_name").alias("after"))


REPAIR_EFFECT_SQL = """
SELECT coalesce(avg(CASE WHEN r.branch_name IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS before,
       coalesce(avg(CASE WHEN o.branch_name IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS after
FROM feed_records r LEFT JOIN outlets o ON r.branch_id = o.branch_id
WHERE r.record_type = 'SALE'
"""

# ------------------------------------------------------------------ totals


def validate_formula(spark: SparkSession, folder: str, tolerance: float = 0.01) -> DataFrame:
    return I.validate_formula(feed_sales(spark, folder), tolerance)


VALIDATE_FORMULA_SQL = """
SELECT count(*) FILTER (WHERE c) AS n_checked,
       count(*) FILTER (WHERE c AND abs(order_subtotal * (1 - discount_applied) - total_amount) <= 0.01) AS n_match,
       coalesce(count(*) FILTER (WHERE c AND abs(order_subtotal * (1 - discount_applied) - total_amount) <= 0.01)
                / nullif(count(*) FILTER (WHERE c), 0)::DOUBLE, 0.0) AS match_rate
FROM (SELECT *, order_subtotal IS NOT NULL AND discount_applied IS NOT NULL AND total_amount IS NOT NULL AS c
      FROM feed_records WHERE record_type = 'SALE')
"""


def formula_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return I.formula_mismatches(feed_sales(spark, folder))


FORMULA_MISMATCHES_SQL = """
SELECT file_path, seq, record_id, order_subtotal, discount_applied, total_amount,
       order_subtotal * (1 - discount_applied) AS predicted_total
FROM feed_records
WHERE record_type = 'SALE' AND order_subtotal IS NOT NULL AND discount_applied IS NOT NULL
  AND total_amount IS NOT NULL AND abs(order_subtotal * (1 - discount_applied) - total_amount) > 0.01
ORDER BY file_path, seq LIMIT 10
"""


def formula_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return I.formula_comparison(feed_sales(spark, folder))


FORMULA_COMPARISON_SQL = """
SELECT file_path, seq, transaction_id, order_subtotal, discount_applied, total_amount,
       order_subtotal - discount_applied AS naive_subtraction,
       order_subtotal * (1 - discount_applied) AS correct_multiplicative
FROM feed_records
WHERE record_type = 'SALE' AND order_subtotal IS NOT NULL AND discount_applied IS NOT NULL
  AND total_amount IS NOT NULL AND discount_applied > 0
ORDER BY file_path, seq LIMIT 5
"""


def solve_missing_field(spark: SparkSession, folder: str) -> DataFrame:
    return I.solve_missing_field(feed_sales(spark, folder))


SOLVE_MISSING_FIELD_SQL = """
SELECT file_path, seq,
  CASE WHEN t IS NULL AND s IS NOT NULL AND d IS NOT NULL THEN 'total_amount'
       WHEN s IS NULL AND t IS NOT NULL AND d IS NOT NULL THEN 'order_subtotal'
       WHEN d IS NULL AND s IS NOT NULL AND t IS NOT NULL THEN 'discount_applied' END AS solved_field,
  CASE WHEN t IS NULL AND s IS NOT NULL AND d IS NOT NULL THEN s * (1 - d)
       WHEN s IS NULL AND t IS NOT NULL AND d IS NOT NULL THEN CASE WHEN 1 - d <> 0 THEN t / (1 - d) END
       WHEN d IS NULL AND s IS NOT NULL AND t IS NOT NULL THEN CASE WHEN s <> 0 THEN 1 - t / s END END AS solved_value
FROM (SELECT file_path, seq, order_subtotal AS s, discount_applied AS d, total_amount AS t
      FROM feed_records WHERE record_type = 'SALE')
"""


def _filled(spark: SparkSession, folder: str) -> DataFrame:
    return I.impute_algebraic(feed_sales(spark, folder))


def impute_algebraic(spark: SparkSession, folder: str) -> DataFrame:
    return _filled(spark, folder).select(
        "file_path", "seq", "total_amount", "total_amount_imputed", "imputation_method"
    )


_FILLED_SQL = """
SELECT *, CASE WHEN total_amount IS NULL AND order_subtotal IS NOT NULL AND discount_applied IS NOT NULL
               THEN order_subtotal * (1 - discount_applied) ELSE total_amount END AS t2,
          (total_amount IS NULL AND order_subtotal IS NOT NULL AND discount_applied IS NOT NULL) AS imp
FROM feed_records WHERE record_type = 'SALE'
"""

IMPUTE_ALGEBRAIC_SQL = f"""
SELECT file_path, seq, t2 AS total_amount, imp AS total_amount_imputed,
       CASE WHEN imp THEN 'algebraic' END AS imputation_method
FROM ({_FILLED_SQL})
"""


def regression_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The fallback model's training rows; the model is fitted and saved.

    The forest is saved under a fresh run folder in the shared location (no
    model is fitted below 30 rows); the rows it was trained on are returned.
    """
    from tillroll.session import new_run_dir

    training = I.regression_training_set(_filled(spark, folder))
    I.train_total_model(training, model_path=f"{new_run_dir(spark, 'fallback_model')}/model")
    return training


REGRESSION_TRAINING_SET_SQL = f"""
SELECT file_path, seq, branch_id, order_channel, payment_method,
       CAST(len(list_filter(string_split(coalesce(order_items, ''), ','), lambda x: trim(x, ' \t\n\r') <> '')) AS INTEGER) AS n_items,
       t2 AS total_amount
FROM ({_FILLED_SQL})
WHERE t2 IS NOT NULL AND branch_id IS NOT NULL AND order_channel IS NOT NULL AND payment_method IS NOT NULL
"""


def impute_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Model predictions for the totals still missing; no rows without a model."""
    filled = _filled(spark, folder)
    model = I.train_total_model(I.regression_training_set(filled))
    out_cols = ["file_path", "seq", "total_amount", "total_amount_imputed", "imputation_method"]
    if model is None:
        return filled.limit(0).select(*out_cols)
    return I.impute_regression(filled, model).select(*out_cols)


def impute_branch_median(spark: SparkSession, folder: str) -> DataFrame:
    filled = _filled(spark, folder)
    todo = filled.filter(F.col("total_amount").isNull()).select("file_path", "seq")
    medianed = I.impute_branch_median(filled)
    return medianed.join(todo, ["file_path", "seq"], "left_semi").select(
        "file_path", "seq", "total_amount", "total_amount_imputed", "imputation_method"
    )


IMPUTE_BRANCH_MEDIAN_SQL = f"""
WITH f AS ({_FILLED_SQL}),
     b AS (SELECT branch_id, quantile_cont(t2, 0.5) AS m FROM f WHERE t2 IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1),
     g AS (SELECT quantile_cont(t2, 0.5) AS m FROM f WHERE t2 IS NOT NULL)
SELECT f.file_path, f.seq, coalesce(b.m, g.m) AS total_amount,
       coalesce(b.m, g.m) IS NOT NULL AS total_amount_imputed,
       CASE WHEN coalesce(b.m, g.m) IS NOT NULL THEN 'branch_median_fallback' END AS imputation_method
FROM f LEFT JOIN b ON f.branch_id = b.branch_id CROSS JOIN g
WHERE f.t2 IS NULL
"""


def flag_implausible(spark: SparkSession, folder: str) -> DataFrame:
    medianed = I.impute_branch_median(_filled(spark, folder))
    return I.flag_implausible(medianed).select(
        "file_path", "seq", F.col("imputation_flagged_implausible").alias("flagged")
    )


FLAG_IMPLAUSIBLE_SQL = f"""
WITH f AS ({_FILLED_SQL}),
     b AS (SELECT branch_id, quantile_cont(t2, 0.5) AS m FROM f WHERE t2 IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1),
     g AS (SELECT quantile_cont(t2, 0.5) AS m FROM f WHERE t2 IS NOT NULL),
     h AS (SELECT f.*, CASE WHEN f.t2 IS NULL THEN coalesce(b.m, g.m) ELSE f.t2 END AS t3,
                  f.imp OR (f.t2 IS NULL AND coalesce(b.m, g.m) IS NOT NULL) AS imp3
           FROM f LEFT JOIN b ON f.branch_id = b.branch_id CROSS JOIN g),
     bo AS (SELECT branch_id, quantile_cont(t3, 0.5) AS m FROM h WHERE NOT imp3 AND t3 IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1),
     go AS (SELECT quantile_cont(t3, 0.5) AS m FROM h WHERE NOT imp3 AND t3 IS NOT NULL)
SELECT h.file_path, h.seq,
       coalesce(h.imp3 AND (h.t3 < 0
            OR (h.order_subtotal IS NOT NULL AND h.t3 > h.order_subtotal + 0.01)
            OR (h.order_subtotal IS NULL AND (h.t3 > 3 * coalesce(bo.m, go.m) OR h.t3 < coalesce(bo.m, go.m) / 3))), false) AS flagged
FROM h LEFT JOIN bo ON h.branch_id = bo.branch_id CROSS JOIN go
"""


def subtotal_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return I.subtotal_anomalies(feed_sales(spark, folder))


SUBTOTAL_ANOMALIES_SQL = """
WITH s AS (SELECT * FROM feed_records WHERE record_type = 'SALE'),
     q AS (SELECT quantile_cont(order_subtotal, 0.25) AS q1, quantile_cont(order_subtotal, 0.75) AS q3,
                  max(order_subtotal) AS mx FROM s WHERE order_subtotal IS NOT NULL),
     f AS (SELECT CASE WHEN q3 = q1 THEN mx ELSE q3 + 3 * (q3 - q1) END AS fence FROM q)
SELECT s.file_path, s.seq, s.order_subtotal,
       CASE WHEN s.order_subtotal <= 0 THEN 'non_positive' ELSE 'implausibly_large' END AS anomaly,
       round_even(f.fence, 2) AS fence
FROM s, f WHERE s.order_subtotal <= 0 OR s.order_subtotal > f.fence
"""


def approx_subtotal_fence(spark: SparkSession, folder: str) -> DataFrame:
    return I.approx_subtotal_fence(feed_sales(spark, folder))


# ------------------------------------------------------------------ profiles


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.field_profile(REC.sales_of(read_batches(spark, folder)))


def _field_profile_sql(tag: str, fields: list[str], repeats: bool = False) -> str:
    kinds = {}
    for name in fields:
        kinds[name] = (
            "double" if name in L.MONEY_FIELDS else "timestamp" if name in L.TIME_FIELDS
            else "date" if name in L.DATE_FIELDS else "int" if name == "seq" else "string"
        )
    parts = []
    for c, kind in kinds.items():
        numeric = kind in ("int", "double")
        lo = f"CAST(min({c}) AS DOUBLE)" if numeric else "CAST(NULL AS DOUBLE)"
        hi = f"CAST(max({c}) AS DOUBLE)" if numeric else "CAST(NULL AS DOUBLE)"
        again = (
            f"(SELECT count(*) FROM (SELECT {c} FROM raw GROUP BY 1 HAVING count({c}) > 1)) AS n_repeated, "
            f"count({c}) - count(DISTINCT {c}) AS n_surplus, "
        )
        parts.append(
            f"SELECT '{c}' AS column_name, '{kind}' AS data_type, count(*) - count({c}) AS null_count, "
            f"coalesce(round_even((count(*) - count({c})) / nullif(count(*), 0)::DOUBLE, 4), 0.0) AS null_rate, "
            f"count(DISTINCT {c}) AS n_distinct, {again if repeats else ''}{lo} AS min_value, {hi} AS max_value FROM raw"
        )
    return f"WITH raw AS (SELECT * FROM ({READ_BATCHES_SQL}) WHERE record_type = '{tag}')\n" + "\nUNION ALL\n".join(parts)


FIELD_PROFILE_SQL = _field_profile_sql("SALE", ["file_path", "seq", *L.RECORD_FIELDS])
EXPENSE_PROFILE_SQL = _field_profile_sql("EXPENSE", [*L.SHARED_FIELDS, *L.EXPENSE_FIELDS], repeats=True)


def expense_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Field profile of the raw expenses; repeated record ids show repeated deliveries."""
    return Q.expense_profile(read_batches(spark, folder))


def duplicate_summary(spark: SparkSession, folder: str, id_column: str = "transaction_id") -> DataFrame:
    return Q.duplicate_summary(REC.sales_of(_t(spark, folder).feed_records), id_column)


DUPLICATE_SUMMARY_SQL = """
WITH c AS (SELECT transaction_id AS id, count(*) AS n FROM feed_records WHERE record_type = 'SALE' GROUP BY 1)
SELECT true AS present, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
       count(id) AS distinct_ids,
       count(*) FILTER (WHERE id IS NOT NULL AND n > 1) AS duplicate_id_count,
       CAST(coalesce(sum(n - 1) FILTER (WHERE id IS NOT NULL AND n > 1), 0) AS BIGINT) AS duplicate_row_count,
       (SELECT coalesce(list(id ORDER BY n DESC, id), []) FROM
           (SELECT id, n FROM c WHERE id IS NOT NULL AND n > 1 ORDER BY n DESC, id LIMIT 5)) AS example_duplicate_ids
FROM c
"""


def empty_completed_orders(spark: SparkSession, folder: str) -> DataFrame:
    return Q.empty_completed_orders(REC.sales_of(_t(spark, folder).feed_records))


EMPTY_COMPLETED_ORDERS_SQL = """
SELECT file_path, seq, record_id, transaction_id FROM feed_records
WHERE record_type = 'SALE' AND transaction_status = 'COMPLETED'
  AND (order_items IS NULL OR regexp_full_match(order_items, '\\s*'))
"""


def branch_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.branch_quality_profile(_t(spark, folder).feed_records)


_PROFILE_SQL = """
WITH s AS (SELECT branch_id, count(*) AS n_sales_records,
                  round_even(avg(CASE WHEN total_amount IS NULL THEN 1.0 ELSE 0.0 END), 4) AS total_amount_null_rate,
                  round_even(avg(CASE WHEN branch_name IS NULL THEN 1.0 ELSE 0.0 END), 4) AS branch_name_null_rate,
                  round_even(avg(CASE WHEN membership_id IS NULL THEN 1.0 ELSE 0.0 END), 4) AS membership_null_rate
           FROM {source} WHERE record_type = 'SALE' AND branch_id IS NOT NULL GROUP BY 1),
     e AS (SELECT branch_id, count(*) AS n FROM feed_records WHERE record_type = 'EXPENSE' GROUP BY 1)
SELECT s.branch_id, s.n_sales_records, s.total_amount_null_rate, s.branch_name_null_rate,
       s.membership_null_rate, s.branch_id IN ('BR-06', 'BR-07', 'BR-15', 'BR-16', 'BR-17') AS is_flagged_branch,
       coalesce(e.n, 0) AS n_expense_records
FROM s LEFT JOIN e USING (branch_id)
"""

BRANCH_QUALITY_PROFILE_SQL = _PROFILE_SQL.format(source="feed_records") + "ORDER BY s.total_amount_null_rate DESC, s.branch_id"


def flagged_vs_other(spark: SparkSession, folder: str) -> DataFrame:
    return Q.flagged_vs_other(branch_quality_profile(spark, folder))


FLAGGED_VS_OTHER_SQL = f"""
SELECT CASE WHEN is_flagged_branch THEN 'flagged_branches' ELSE 'other_branches' END AS branch_group,
       round_even(avg(total_amount_null_rate), 4) AS total_amount_null_rate,
       round_even(avg(branch_name_null_rate), 4) AS branch_name_null_rate,
       round_even(avg(membership_null_rate), 4) AS membership_null_rate
FROM ({_PROFILE_SQL.format(source="feed_records")}) GROUP BY 1
"""


def channel_source_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return Q.channel_source_crosstab(REC.sales_of(_t(spark, folder).feed_records))


CHANNEL_SOURCE_CROSSTAB_SQL = """
SELECT order_channel, count(*) FILTER (WHERE order_source = 'ONLINE') AS online,
       count(*) FILTER (WHERE order_source = 'PHYSICAL') AS physical
FROM feed_records WHERE record_type = 'SALE' AND order_channel IS NOT NULL AND order_source IS NOT NULL
GROUP BY 1
"""


def negative_dwell(spark: SparkSession, folder: str) -> DataFrame:
    return Q.negative_dwell(feed_sales(spark, folder))


NEGATIVE_DWELL_SQL = f"""
SELECT file_path, seq, record_id,
       (epoch_us(customer_departure_time) - epoch_us(customer_arrival_time)) / 60000000.0 AS dwell_minutes
FROM ({SALES_SQL_VIEW})
WHERE customer_departure_time < customer_arrival_time
"""


def quality_profile_stages(spark: SparkSession, folder: str) -> DataFrame:
    """The branch scorecard of raw records and of repaired, formula-filled ones."""
    t = _t(spark, folder)
    raw = t.feed_records
    typed = L.typed_records(raw)
    repaired_sales = I.impute_algebraic(REC.repair_branch_fields(REC.sales_of(typed), t.outlets))
    repaired = repaired_sales.select(*typed.columns).unionByName(REC.expenses_of(typed))
    cols = Q.branch_quality_profile(raw).columns
    return (
        Q.branch_quality_profile(raw).select(F.lit("raw").alias("stage"), *cols)
        .unionByName(Q.branch_quality_profile(repaired).select(F.lit("repaired").alias("stage"), *cols))
    )


QUALITY_PROFILE_STAGES_SQL = f"""
SELECT 'raw' AS stage, * FROM ({_PROFILE_SQL.format(source="feed_records")})
UNION ALL
SELECT 'repaired' AS stage, * FROM ({_PROFILE_SQL.format(source='''(
    SELECT r.record_type, r.branch_id, o.branch_name, r.membership_id,
           CASE WHEN r.total_amount IS NULL AND r.order_subtotal IS NOT NULL AND r.discount_applied IS NOT NULL
                THEN r.order_subtotal * (1 - r.discount_applied) ELSE r.total_amount END AS total_amount
    FROM feed_records r LEFT JOIN outlets o ON r.branch_id = o.branch_id)''')})
"""

# ------------------------------------------------------------------ items


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return IT.order_lines(REC.sales_of(_t(spark, folder).feed_records))


ORDER_LINES_SQL = r"""
WITH e AS (
  SELECT file_path, seq, unnest(string_split(coalesce(order_items, ''), ',')) AS part,
         generate_subscripts(string_split(coalesce(order_items, ''), ','), 1) AS i
  FROM feed_records WHERE record_type = 'SALE'),
s AS (SELECT file_path, seq, i, regexp_replace(part, '^[\s]+|[\s]+$', '', 'g') AS entry FROM e),
n AS (SELECT file_path, seq, entry, row_number() OVER (PARTITION BY file_path, seq ORDER BY i) - 1 AS pos
      FROM s WHERE entry <> '')
SELECT file_path, seq, CAST(pos AS INTEGER) AS pos,
       CASE WHEN regexp_full_match(entry, '(.+?)\([xX]([0-9]+)\)')
            THEN regexp_replace(regexp_extract(entry, '^(.+?)\([xX]([0-9]+)\)$', 1), '^[\s]+|[\s]+$', '', 'g')
            ELSE entry END AS item_name,
       CASE WHEN regexp_full_match(entry, '(.+?)\([xX]([0-9]+)\)')
            THEN CAST(regexp_extract(entry, '^(.+?)\([xX]([0-9]+)\)$', 2) AS INTEGER) ELSE 1 END AS quantity
FROM n
"""


def item_match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    names = IT.distinct_names(order_lines(spark, folder))
    return IT.rank_candidates(IT.item_match_candidates(names, _menu(spark, folder)))


def item_name_corrections(spark: SparkSession, folder: str, cutoff: float = IT.TYPO_CUTOFF) -> DataFrame:
    names = IT.distinct_names(order_lines(spark, folder))
    return IT.item_name_corrections(names, _menu(spark, folder), cutoff)


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    sales = REC.sales_of(_t(spark, folder).feed_records)
    return IT.clean_order_items(sales, _menu(spark, folder)).select(
        "file_path", "seq", "order_items_clean", "order_items_typo_fixed"
    )


def item_correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    sales = REC.sales_of(_t(spark, folder).feed_records)
    return IT.item_correction_audit(sales, _menu(spark, folder))


def top_ordered_items(spark: SparkSession, folder: str, top_n: int = 8) -> DataFrame:
    sales = REC.sales_of(_t(spark, folder).feed_records)
    return IT.top_ordered_items(sales, _menu(spark, folder), top_n)


def unmatched_items(spark: SparkSession, folder: str) -> DataFrame:
    sales = REC.sales_of(_t(spark, folder).feed_records).filter(F.col("transaction_id").isNotNull())
    return IT.unmatched_items(sales, _menu(spark, folder))


def item_line_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered item lines that the stored item lines would not take as they are."""
    sales = REC.sales_of(_t(spark, folder).feed_records).filter(F.col("transaction_id").isNotNull())
    return IT.item_line_violations(sales, _menu(spark, folder))


def channel_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales whose order channel and order source contradict each other."""
    channel, source = F.col("order_channel"), F.col("order_source")
    conflict = ((channel == "IN_STORE") & (source == "ONLINE")) | ((channel == "ONLINE") & (source == "PHYSICAL"))
    return _t(spark, folder).feed_records.where((F.col("record_type") == "SALE") & conflict).select(
        "file_path", "seq", "record_id", "transaction_id", "branch_id", "order_channel", "order_source"
    )


CHANNEL_SOURCE_CONFLICTS_SQL = """
SELECT file_path, seq, record_id, transaction_id, branch_id, order_channel, order_source FROM feed_records
WHERE record_type = 'SALE' AND (order_channel, order_source) IN (('IN_STORE', 'ONLINE'), ('ONLINE', 'PHYSICAL'))
"""


def imputation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the fallbacks for missing totals, per branch as delivered."""
    return B.imputation_backtest(feed_sales(spark, folder))


def batch_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of batch files that deliver mostly the same records."""
    return O.batch_overlap(read_batches(spark, folder))


BATCH_OVERLAP_SQL = """
WITH i AS (SELECT DISTINCT file_path, record_id FROM feed_records
           WHERE file_path IN (SELECT file_path FROM feed_files WHERE records_present)),
     n AS (SELECT file_path, count(*) AS n FROM i GROUP BY file_path),
     s AS (SELECT a.file_path AS a, b.file_path AS b, count(*) AS k
           FROM i a JOIN i b USING (record_id) WHERE a.file_path < b.file_path GROUP BY ALL)
SELECT s.a, s.b, na.n, nb.n, k, k / least(na.n, nb.n)
FROM s JOIN n na ON na.file_path = s.a JOIN n nb ON nb.file_path = s.b WHERE 2 * k > least(na.n, nb.n)
"""
