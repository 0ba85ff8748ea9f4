"""Report jobs agree with their SQL statements run in DuckDB."""

from __future__ import annotations

import os

import pytest

from tests.sql_check import assert_same_rows, duckdb_over, rows_of_spark, rows_of_sql
from tillroll.plans import reports as P

# (job, SQL, whether the row order is part of the answer)
CASES = [
    ("member_retention", P.MEMBER_RETENTION_SQL, False),
    ("expense_breakdown", P.EXPENSE_BREAKDOWN_SQL, False),
    ("network_profit", P.NETWORK_PROFIT_SQL, False),
    ("branch_data_quality", P.BRANCH_DATA_QUALITY_SQL, False),
    ("items_bought_together", P.ITEMS_BOUGHT_TOGETHER_SQL, False),
    ("total_revenue", P.TOTAL_REVENUE_SQL, False),
    ("average_order_value", P.AVERAGE_ORDER_VALUE_SQL, False),
    ("failed_transactions", P.FAILED_TRANSACTIONS_SQL, False),
    ("total_expenses", P.TOTAL_EXPENSES_SQL, False),
    ("member_vs_walkin", P.MEMBER_VS_WALKIN_SQL, False),
    ("avg_dwell_time", P.AVG_DWELL_TIME_SQL, False),
    ("imputation_summary", P.IMPUTATION_SUMMARY_SQL, False),
    ("revenue_by_branch", P.REVENUE_BY_BRANCH_SQL, True),
    ("revenue_by_region", P.REVENUE_BY_REGION_SQL, True),
    ("payment_method_split", P.PAYMENT_METHOD_SPLIT_SQL, True),
    ("order_channel_split", P.ORDER_CHANNEL_SPLIT_SQL, True),
    ("transaction_status_counts", P.TRANSACTION_STATUS_COUNTS_SQL, False),
    ("expense_category_counts", P.EXPENSE_CATEGORY_COUNTS_SQL, True),
    ("revenue_vs_expenses", P.REVENUE_VS_EXPENSES_SQL, False),
    ("membership_penetration", P.MEMBERSHIP_PENETRATION_SQL, True),
    ("discount_usage_rate", P.DISCOUNT_USAGE_RATE_SQL, False),
    ("dwell_time_by_branch", P.DWELL_TIME_BY_BRANCH_SQL, True),
    ("weekly_revenue", P.WEEKLY_REVENUE_SQL, True),
    ("daily_revenue", P.DAILY_REVENUE_SQL, False),
    ("revenue_by_payment_method", P.REVENUE_BY_PAYMENT_METHOD_SQL, True),
    ("profit_by_branch", P.PROFIT_BY_BRANCH_SQL, False),
    ("revenue_by_order_channel", P.REVENUE_BY_ORDER_CHANNEL_SQL, True),
    ("expense_approval_split", P.EXPENSE_APPROVAL_SPLIT_SQL, True),
    ("imputed_revenue_share", P.IMPUTED_REVENUE_SHARE_SQL, False),
    ("dwell_vs_order_size", P.DWELL_VS_ORDER_SIZE_SQL, False),
    ("category_shares", P.CATEGORY_SHARES_SQL, False),
    ("top_branches", P.TOP_BRANCHES_SQL, True),
    ("bottom_branches", P.BOTTOM_BRANCHES_SQL, True),
    ("best_and_worst_branch", P.BEST_AND_WORST_BRANCH_SQL, False),
    ("branch_report", P.BRANCH_REPORT_SQL, False),
    ("regional_report", P.REGIONAL_REPORT_SQL, False),
    ("operations_report", P.OPERATIONS_REPORT_SQL, False),
    ("sales_enriched", P.SALES_ENRICHED_SQL, False),
    ("expenses_enriched", P.EXPENSES_ENRICHED_SQL, False),
    ("branch_options", P.BRANCH_OPTIONS_SQL, True),
    ("filter_by_branch", P.FILTER_BY_BRANCH_SQL, False),
    ("item_order_counts", P.ITEM_ORDER_COUNTS_SQL, True),
    ("top_items_by_quantity", P.TOP_ITEMS_BY_QUANTITY_SQL, True),
    ("warehouse_scan", P.WAREHOUSE_SCAN_SQL, False),
    ("branch_dimension_job", P.BRANCH_DIMENSION_SQL, False),
    ("menu_dimension_job", P.MENU_DIMENSION_SQL, False),
    ("branches_per_region", P.BRANCHES_PER_REGION_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, medium_dir, name, sql, ordered):
    got = rows_of_spark(getattr(P, name)(spark, medium_dir))
    want = rows_of_sql(duckdb_over(medium_dir), sql)
    assert_same_rows(got, want, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, name, sql, ordered):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = rows_of_spark(getattr(P, name)(spark, odd))
    want = rows_of_sql(duckdb_over(odd), sql)
    assert_same_rows(got, want, ordered=ordered)


@pytest.mark.parametrize("period,days", [("Today", None), ("1W", 7), ("1M", 30), ("3M", 90)])
def test_period_filter_cutoffs(spark, medium_dir, period, days):
    import datetime as dt

    from tillroll.operators import reports as R
    from tillroll.sources import tables as T

    sales = T.Tables(spark, medium_dir).sales_ledger
    as_of = dt.datetime(2026, 3, 15, 17, 30)
    got = {r.record_id for r in R.filter_by_period(sales, period, as_of).collect()}
    cutoff = dt.datetime(2026, 3, 15) if days is None else as_of - dt.timedelta(days=days)
    want = {r.record_id for r in sales.collect() if r.customer_arrival_time >= cutoff}
    assert got == want and (period == "Today" or got)


def test_revenue_vs_expenses_can_list_every_registered_branch(spark, medium_dir):
    from tillroll.sources import tables as T

    rows = P.revenue_vs_expenses(spark, medium_dir, all_registered=True).collect()
    outlets = T.Tables(spark, medium_dir).outlets
    assert sorted(r.branch_id for r in rows) == sorted(r.branch_id for r in outlets.collect())
    idle = [r for r in rows if r.branch_id == "BR-33"]
    assert idle and float(idle[0].revenue) == 0.0


def test_branch_scoped_reports(spark, medium_dir):
    from collections import Counter

    from tillroll.sources import tables as T

    t = T.Tables(spark, medium_dir)
    sales = [r for r in t.sales_ledger.collect() if r.branch_id == "BR-14"]
    ids = {r.record_id for r in sales}
    report = P.branch_report(spark, medium_dir, branch_id="BR-14").first()
    done = [r.total_amount for r in sales if r.transaction_status == "COMPLETED"]
    assert report.n_transactions == len(sales) and float(report.revenue) == pytest.approx(float(sum(done)))
    assert report.n_failed == sum(r.transaction_status == "FAILED" for r in sales)
    methods = Counter(r.payment_method for r in sales)
    assert report.top_payment_method == min(methods, key=lambda m: (-methods[m], m))
    units = Counter()
    completed = {r.record_id for r in sales if r.transaction_status == "COMPLETED"}
    for line in t.ledger_lines.collect():
        if line.record_id in completed:
            units[line.menu_item_id] += line.quantity
    top = P.top_items_by_quantity(spark, medium_dir, branch_id="BR-14", limit=3).collect()
    assert [r.units for r in top] == sorted(units.values(), reverse=True)[:3]
    assert ids


def test_category_shares_on_another_column(spark, medium_dir):
    from collections import Counter

    from tillroll.sources import tables as T

    counts = Counter(r.order_channel for r in T.Tables(spark, medium_dir).sales_ledger.collect())
    rows = {r.category: r for r in P.category_shares(spark, medium_dir, column="order_channel").collect()}
    total = sum(counts.values())
    assert {k: r.n for k, r in rows.items()} == dict(counts)
    assert all(r.n_categories == len(counts) for r in rows.values())
    assert [k for k, r in rows.items() if r.is_largest] == [min(counts, key=lambda c: (-counts[c], c))]
    assert [k for k, r in rows.items() if r.is_smallest] == [min(counts, key=lambda c: (counts[c], c))]
    for k, r in rows.items():
        assert r.share_pct == pytest.approx(round(100 * counts[k] / total, 1), abs=0.05)
