"""Feed, load and sink jobs agree with their SQL statements run in DuckDB."""

from __future__ import annotations

import os

import pytest

from tests.sql_check import assert_same_rows, duckdb_over, rows_of_spark, rows_of_sql
from tillroll.plans import feed as P
from tillroll.plans import outputs as O
from tillroll.plans import quarantine as QR
from tillroll.plans import reports as R
from tillroll.plans import warehouse as W

CASES = [
    (P.read_batches, P.READ_BATCHES_SQL),
    (P.read_recent_batches, P.READ_RECENT_BATCHES_SQL),
    (P.read_batches_since, P.READ_BATCHES_SINCE_SQL),
    (P.batch_provenance, P.BATCH_PROVENANCE_SQL),
    (P.order_lines, P.ORDER_LINES_SQL),
    (P.split_record_types, P.SPLIT_RECORD_TYPES_SQL),
    (P.drop_empty_columns, P.DROP_EMPTY_COLUMNS_SQL),
    (P.repair_branch_fields, P.REPAIR_BRANCH_FIELDS_SQL),
    (P.unresolved_branches, P.UNRESOLVED_BRANCHES_SQL),
    (P.record_type_mix, P.RECORD_TYPE_MIX_SQL),
    (P.repair_effect, P.REPAIR_EFFECT_SQL),
    (P.validate_formula, P.VALIDATE_FORMULA_SQL),
    (P.formula_mismatches, P.FORMULA_MISMATCHES_SQL),
    (P.formula_comparison, P.FORMULA_COMPARISON_SQL),
    (P.solve_missing_field, P.SOLVE_MISSING_FIELD_SQL),
    (P.impute_algebraic, P.IMPUTE_ALGEBRAIC_SQL),
    (P.regression_training_set, P.REGRESSION_TRAINING_SET_SQL),
    (P.impute_branch_median, P.IMPUTE_BRANCH_MEDIAN_SQL),
    (P.flag_implausible, P.FLAG_IMPLAUSIBLE_SQL),
    (P.subtotal_anomalies, P.SUBTOTAL_ANOMALIES_SQL),
    (P.field_profile, P.FIELD_PROFILE_SQL),
    (P.duplicate_summary, P.DUPLICATE_SUMMARY_SQL),
    (P.empty_completed_orders, P.EMPTY_COMPLETED_ORDERS_SQL),
    (P.branch_quality_profile, P.BRANCH_QUALITY_PROFILE_SQL),
    (P.flagged_vs_other, P.FLAGGED_VS_OTHER_SQL),
    (P.channel_source_crosstab, P.CHANNEL_SOURCE_CROSSTAB_SQL),
    (P.negative_dwell, P.NEGATIVE_DWELL_SQL),
    (P.quality_profile_stages, P.QUALITY_PROFILE_STAGES_SQL),
    (W.upsert_branches_job, W.UPSERT_BRANCHES_SQL),
    (W.insert_menu_items_job, W.INSERT_MENU_ITEMS_SQL),
    (W.upsert_expenses_job, W.UPSERT_EXPENSES_SQL),
    (W.constraint_violations_job, W.CONSTRAINT_VIOLATIONS_SQL),
    (W.violations_by_rule, W.VIOLATIONS_BY_RULE_SQL),
    (W.quarantine_by_branch, W.QUARANTINE_BY_BRANCH_SQL),
    (W.load_reconciliation, W.LOAD_RECONCILIATION_SQL),
    (P.expense_profile, P.EXPENSE_PROFILE_SQL),
    (P.files_missed_by_lookback, P.FILES_MISSED_BY_LOOKBACK_SQL),
    (P.channel_source_conflicts, P.CHANNEL_SOURCE_CONFLICTS_SQL),
    (P.batch_overlap, P.BATCH_OVERLAP_SQL),
    (QR.reload_quarantined_job, QR.RELOAD_QUARANTINED_SQL),
    (R.peak_occupancy, R.PEAK_OCCUPANCY_SQL),
    (R.revenue_cube, R.REVENUE_CUBE_SQL),
    (O.csv_append_roundtrip, O.CSV_APPEND_ROUNDTRIP_SQL),
    (O.json_audit_sink, O.JSON_AUDIT_SINK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = rows_of_spark(job(spark, path))
    want = rows_of_sql(duckdb_over(path), sql)
    assert_same_rows(got, want)


def test_approximate_fence_is_within_one_percent(spark, medium_dir):
    approx = P.approx_subtotal_fence(spark, medium_dir).first()
    exact = P.I.subtotal_fence(P.feed_sales(spark, medium_dir)).first()
    for name in ("q1", "q3", "fence"):
        assert abs(approx[name] - exact[name]) <= 0.01 * abs(exact[name]), name
    sales = P.feed_sales(spark, medium_dir)
    assert approx.n_over == sales.filter(sales.order_subtotal > approx.fence).count()
