"""Report jobs over a warehouse folder.

Each job takes a session and the folder holding the warehouse tables and
returns the report as a DataFrame.  The ``*_SQL`` constants state the same
reports in plain SQL over tables registered under their own names; the
test suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import reports as R
from tillroll.operators.medians import daily_summaries
from tillroll.operators.medians import median_history as median_of_periods
from tillroll.operators.occupancy import peak_occupancy as guests_at_once
from tillroll.session import new_run_dir
from tillroll.sources import tables as T
from tillroll.sources.dimensions import branch_dimension, menu_dimension


def _t(spark: SparkSession, folder: str) -> T.Tables:
    return T.Tables(spark, folder)


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.total_revenue(_t(spark, folder).sales_ledger)


TOTAL_REVENUE_SQL = """
SELECT coalesce(sum(total_amount), 0) AS total_revenue
FROM sales_ledger WHERE transaction_status = 'COMPLETED'
"""


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return R.average_order_value(_t(spark, folder).sales_ledger)


AVERAGE_ORDER_VALUE_SQL = """
SELECT coalesce(avg(CAST(total_amount AS DOUBLE)), 0.0) AS average_order_value
FROM sales_ledger WHERE transaction_status = 'COMPLETED'
"""


def failed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return R.failed_transactions(_t(spark, folder).sales_ledger)


FAILED_TRANSACTIONS_SQL = """
SELECT count_if(transaction_status = 'FAILED') AS n_failed,
       coalesce(round_even(100.0 * count_if(transaction_status = 'FAILED') / nullif(count(*), 0), 1), 0.0) AS failed_pct
FROM sales_ledger
"""


def total_expenses(spark: SparkSession, folder: str) -> DataFrame:
    return R.total_expenses(_t(spark, folder).expense_ledger)


TOTAL_EXPENSES_SQL = """
SELECT coalesce(sum(amount), 0) AS total_expenses FROM expense_ledger
"""


def member_vs_walkin(spark: SparkSession, folder: str) -> DataFrame:
    return R.member_vs_walkin(_t(spark, folder).sales_ledger)


MEMBER_VS_WALKIN_SQL = """
SELECT count(membership_id) AS members,
       count(*) - count(membership_id) AS walk_ins,
       coalesce(round_even(100.0 * count(membership_id) / nullif(count(*), 0), 1), 0.0) AS member_pct
FROM sales_ledger
"""


def avg_dwell_time(spark: SparkSession, folder: str) -> DataFrame:
    return R.avg_dwell_time(_t(spark, folder).sales_ledger)


AVG_DWELL_TIME_SQL = """
SELECT coalesce(round_even(avg(d), 1), 0.0) AS avg_dwell_minutes
FROM (SELECT (epoch_us(customer_departure_time) - epoch_us(customer_arrival_time)) / 60000000.0 AS d
      FROM sales_ledger) WHERE d > 0
"""


def imputation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.imputation_summary(_t(spark, folder).sales_ledger)


IMPUTATION_SUMMARY_SQL = """
SELECT count(*) AS n_rows,
       count_if(total_amount_imputed) AS n_imputed,
       coalesce(round_even(100.0 * count_if(total_amount_imputed) / nullif(count(*), 0), 1), 0.0) AS imputed_pct,
       count_if(total_amount_imputed AND imputation_method = 'algebraic') AS n_algebraic,
       count_if(total_amount_imputed AND imputation_method = 'regression') AS n_regression,
       count_if(total_amount_imputed AND imputation_method = 'branch_median_fallback') AS n_branch_median
FROM sales_ledger
"""


def revenue_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.revenue_by_branch(t.sales_ledger, t.outlets)


REVENUE_BY_BRANCH_SQL = """
SELECT r.branch_id, o.branch_name, r.revenue
FROM (SELECT branch_id, sum(total_amount) AS revenue FROM sales_ledger
      WHERE transaction_status = 'COMPLETED' GROUP BY branch_id) r
LEFT JOIN outlets o USING (branch_id)
ORDER BY r.revenue DESC, r.branch_id
"""

_REGION_OF_BRANCH = """
SELECT o.*, coalesce(s.region, 'Other') AS region
FROM outlets o LEFT JOIN state_regions s
  ON regexp_replace(o.state, '^\\s+|\\s+$', '', 'g') = s.state
"""


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.revenue_by_region(t.sales_ledger, branch_dimension(t.outlets, t.state_regions, strict=False))


REVENUE_BY_REGION_SQL = f"""
SELECT b.region, sum(s.total_amount) AS revenue
FROM sales_ledger s JOIN ({_REGION_OF_BRANCH}) b USING (branch_id)
WHERE s.transaction_status = 'COMPLETED'
GROUP BY b.region ORDER BY revenue DESC, b.region
"""


def payment_method_split(spark: SparkSession, folder: str) -> DataFrame:
    return R.payment_method_split(_t(spark, folder).sales_ledger)


PAYMENT_METHOD_SPLIT_SQL = """
SELECT payment_method, count(*) AS n_sales FROM sales_ledger
GROUP BY payment_method ORDER BY n_sales DESC, payment_method
"""


def order_channel_split(spark: SparkSession, folder: str) -> DataFrame:
    return R.order_channel_split(_t(spark, folder).sales_ledger)


ORDER_CHANNEL_SPLIT_SQL = """
SELECT order_channel, count(*) AS n_sales FROM sales_ledger
GROUP BY order_channel ORDER BY n_sales DESC, order_channel
"""


def transaction_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.transaction_status_counts(_t(spark, folder).sales_ledger)


TRANSACTION_STATUS_COUNTS_SQL = """
SELECT transaction_status, count(*) AS n_sales FROM sales_ledger GROUP BY transaction_status
"""


def expense_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.expense_category_counts(_t(spark, folder).expense_ledger)


EXPENSE_CATEGORY_COUNTS_SQL = """
SELECT expense_category, count(*) AS n_expenses FROM expense_ledger
GROUP BY expense_category ORDER BY n_expenses DESC, expense_category
"""


def expense_approval_split(spark: SparkSession, folder: str) -> DataFrame:
    return R.expense_approval_split(_t(spark, folder).expense_ledger)


EXPENSE_APPROVAL_SPLIT_SQL = """
SELECT approval_status, count(*) AS n_expenses, sum(amount) AS amount FROM expense_ledger
GROUP BY approval_status ORDER BY n_expenses DESC, approval_status
"""


def revenue_vs_expenses(spark: SparkSession, folder: str, all_registered: bool = False) -> DataFrame:
    t = _t(spark, folder)
    return R.revenue_vs_expenses(t.sales_ledger, t.expense_ledger, t.outlets, all_registered)


REVENUE_VS_EXPENSES_SQL = """
WITH r AS (SELECT branch_id, sum(total_amount) AS revenue FROM sales_ledger
           WHERE transaction_status = 'COMPLETED' GROUP BY branch_id),
     e AS (SELECT branch_id, sum(amount) AS expenses FROM expense_ledger GROUP BY branch_id)
SELECT coalesce(r.branch_id, e.branch_id) AS branch_id, o.branch_name,
       coalesce(r.revenue, 0) AS revenue, coalesce(e.expenses, 0) AS expenses
FROM r FULL OUTER JOIN e ON r.branch_id = e.branch_id
LEFT JOIN outlets o ON o.branch_id = coalesce(r.branch_id, e.branch_id)
"""


def membership_penetration(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.membership_penetration(t.sales_ledger, t.outlets)


MEMBERSHIP_PENETRATION_SQL = """
SELECT s.branch_id, o.branch_name,
       round_even(100.0 * count(s.membership_id) / count(*), 1) AS member_pct
FROM sales_ledger s LEFT JOIN outlets o USING (branch_id)
GROUP BY s.branch_id, o.branch_name ORDER BY member_pct DESC, s.branch_id
"""


def discount_usage_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.discount_usage_rate(t.sales_ledger, t.outlets)


DISCOUNT_USAGE_RATE_SQL = """
SELECT o.branch_id, o.branch_name,
       count_if(s.discount_applied > 0) / nullif(count(s.record_id), 0)::DOUBLE AS discount_rate
FROM outlets o LEFT JOIN sales_ledger s USING (branch_id)
GROUP BY o.branch_id, o.branch_name
"""


def dwell_time_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.dwell_time_by_branch(t.sales_ledger, t.outlets)


DWELL_TIME_BY_BRANCH_SQL = """
SELECT d.branch_id, o.branch_name, round(avg(d.m), 2) AS avg_dwell_minutes, count(*) AS n_sales
FROM (SELECT branch_id,
             (epoch_us(customer_departure_time) - epoch_us(customer_arrival_time)) / 60000000.0 AS m
      FROM sales_ledger) d
LEFT JOIN outlets o USING (branch_id)
WHERE d.m > 0
GROUP BY d.branch_id, o.branch_name ORDER BY avg_dwell_minutes DESC, d.branch_id
"""

_UTC_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_us(customer_arrival_time) / 86400000000) AS INTEGER))"


def weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.weekly_revenue(_t(spark, folder).sales_ledger)


WEEKLY_REVENUE_SQL = f"""
SELECT CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS week_start,
       sum(total_amount) AS revenue, count(*) AS n_sales
FROM (SELECT {_UTC_DAY} AS d, total_amount FROM sales_ledger
      WHERE transaction_status = 'COMPLETED')
GROUP BY 1 ORDER BY 1
"""


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_revenue(_t(spark, folder).sales_ledger)


DAILY_REVENUE_SQL = f"""
SELECT {_UTC_DAY} AS day, branch_id, sum(total_amount) AS revenue, count(*) AS n_sales
FROM sales_ledger WHERE transaction_status = 'COMPLETED'
GROUP BY 1, 2 ORDER BY 1, 2
"""


def revenue_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_by_payment_method(_t(spark, folder).sales_ledger)


REVENUE_BY_PAYMENT_METHOD_SQL = """
SELECT payment_method, sum(total_amount) AS revenue, count(*) AS n_sales
FROM sales_ledger WHERE transaction_status = 'COMPLETED'
GROUP BY payment_method ORDER BY revenue DESC, payment_method
"""


def revenue_by_order_channel(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_by_order_channel(_t(spark, folder).sales_ledger)


REVENUE_BY_ORDER_CHANNEL_SQL = """
SELECT order_channel, sum(total_amount) AS revenue, count(*) AS n_sales
FROM sales_ledger WHERE transaction_status = 'COMPLETED'
GROUP BY order_channel ORDER BY revenue DESC, order_channel
"""


def profit_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.profit_by_branch(t.sales_ledger, t.expense_ledger, t.outlets)


PROFIT_BY_BRANCH_SQL = """
WITH r AS (SELECT branch_id, sum(total_amount) AS revenue FROM sales_ledger
           WHERE transaction_status = 'COMPLETED' GROUP BY branch_id),
     e AS (SELECT branch_id, sum(amount) AS approved FROM expense_ledger
           WHERE approval_status = 'APPROVED' GROUP BY branch_id)
SELECT o.branch_id, o.branch_name, coalesce(r.revenue, 0) AS revenue,
       coalesce(e.approved, 0) AS approved_expenses,
       coalesce(r.revenue, 0) - coalesce(e.approved, 0) AS profit
FROM outlets o LEFT JOIN r USING (branch_id) LEFT JOIN e USING (branch_id)
"""


def imputed_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return R.imputed_revenue_share(_t(spark, folder).sales_ledger)


IMPUTED_REVENUE_SHARE_SQL = """
WITH m AS (SELECT imputation_method, sum(total_amount) AS revenue FROM sales_ledger
           WHERE transaction_status = 'COMPLETED' GROUP BY imputation_method)
SELECT imputation_method, revenue,
       coalesce(round_even(100.0 * CAST(revenue AS DOUBLE) / nullif(CAST((SELECT sum(revenue) FROM m) AS DOUBLE), 0), 2), 0.0) AS revenue_pct
FROM m
"""


def dwell_vs_order_size(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.dwell_vs_order_size(t.sales_ledger, t.ledger_lines)


DWELL_VS_ORDER_SIZE_SQL = """
WITH sz AS (SELECT record_id, sum(quantity) AS units FROM ledger_lines GROUP BY record_id),
     d AS (SELECT record_id,
                  (epoch_us(customer_departure_time) - epoch_us(customer_arrival_time)) / 60000000.0 AS m
           FROM sales_ledger)
SELECT CAST(coalesce(sz.units, 0) AS BIGINT) AS order_size, avg(d.m) AS avg_dwell_minutes, count(*) AS n_sales
FROM d LEFT JOIN sz USING (record_id) WHERE d.m > 0
GROUP BY 1 ORDER BY 1
"""


def category_shares(spark: SparkSession, folder: str, column: str = "payment_method") -> DataFrame:
    return R.category_shares(_t(spark, folder).sales_ledger, column)


CATEGORY_SHARES_SQL = """
WITH c AS (SELECT payment_method AS category, count(*) AS n FROM sales_ledger GROUP BY 1),
     s AS (SELECT sum(n) AS total, count(*) AS k,
                  arg_min(category, (-n, category)) AS largest,
                  arg_min(category, (n, category)) AS smallest FROM c)
SELECT c.category, c.n, round_even(100.0 * c.n / s.total, 1) AS share_pct,
       c.category = s.largest AS is_largest, c.category = s.smallest AS is_smallest,
       s.k AS n_categories
FROM c, s
"""

_BRANCH_REVENUE = """
SELECT branch_id, sum(total_amount) AS revenue FROM sales_ledger
WHERE transaction_status = 'COMPLETED' GROUP BY branch_id
"""


def top_branches(spark: SparkSession, folder: str, n: int = 5, prefix: str = R.BRAND_PREFIX) -> DataFrame:
    t = _t(spark, folder)
    return R.top_branches(t.sales_ledger, t.outlets, n, prefix)


TOP_BRANCHES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY r.revenue DESC, r.branch_id) AS INTEGER) AS rank,
       r.branch_id, replace(o.branch_name, 'Ember Kitchen ', '') AS branch_name, r.revenue
FROM ({_BRANCH_REVENUE}) r LEFT JOIN outlets o USING (branch_id)
ORDER BY r.revenue DESC, r.branch_id LIMIT 5
"""


def bottom_branches(spark: SparkSession, folder: str, n: int = 5, prefix: str = R.BRAND_PREFIX) -> DataFrame:
    t = _t(spark, folder)
    return R.bottom_branches(t.sales_ledger, t.outlets, n, prefix)


BOTTOM_BRANCHES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY r.revenue, r.branch_id) AS INTEGER) AS rank,
       r.branch_id, replace(o.branch_name, 'Ember Kitchen ', '') AS branch_name, r.revenue
FROM ({_BRANCH_REVENUE}) r LEFT JOIN outlets o USING (branch_id)
ORDER BY r.revenue, r.branch_id LIMIT 5
"""


def best_and_worst_branch(spark: SparkSession, folder: str, prefix: str = R.BRAND_PREFIX) -> DataFrame:
    t = _t(spark, folder)
    return R.best_and_worst_branch(t.sales_ledger, t.outlets, prefix)


_BEST_WORST = f"""
SELECT coalesce(arg_min(replace(o.branch_name, 'Ember Kitchen ', ''), (-r.revenue, r.branch_id)), 'N/A') AS best_branch,
       coalesce(arg_min(replace(o.branch_name, 'Ember Kitchen ', ''), (r.revenue, r.branch_id)), 'N/A') AS worst_branch
FROM ({_BRANCH_REVENUE}) r LEFT JOIN outlets o USING (branch_id)
"""

BEST_AND_WORST_BRANCH_SQL = _BEST_WORST


def branch_report(spark: SparkSession, folder: str, branch_id: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    return R.branch_report(t.sales_ledger, t.ledger_lines, menu_dimension(t.menu_catalog), branch_id)


BRANCH_REPORT_SQL = """
WITH h AS (SELECT coalesce(sum(total_amount) FILTER (WHERE transaction_status = 'COMPLETED'), 0) AS revenue,
                  count(*) AS n_transactions,
                  coalesce(avg(CAST(total_amount AS DOUBLE)) FILTER (WHERE transaction_status = 'COMPLETED'), 0.0) AS avg_order_value,
                  count_if(transaction_status = 'FAILED') AS n_failed
           FROM sales_ledger),
     it AS (SELECT lower(trim(m.item_name)) AS item_name, count(*) AS n
            FROM ledger_lines l JOIN menu_catalog m USING (menu_item_id)
            WHERE l.record_id IN (SELECT record_id FROM sales_ledger) GROUP BY 1),
     pm AS (SELECT payment_method, count(*) AS n FROM sales_ledger GROUP BY 1)
SELECT h.*, (SELECT arg_min(item_name, (-n, item_name)) FROM it) AS top_item,
       (SELECT arg_min(payment_method, (-n, payment_method)) FROM pm) AS top_payment_method
FROM h
"""


def regional_report(spark: SparkSession, folder: str, prefix: str = R.BRAND_PREFIX) -> DataFrame:
    t = _t(spark, folder)
    return R.regional_report(t.sales_ledger, t.expense_ledger, t.outlets, prefix)


REGIONAL_REPORT_SQL = f"""
SELECT (SELECT coalesce(sum(total_amount), 0) FROM sales_ledger WHERE transaction_status = 'COMPLETED') AS revenue,
       (SELECT count(DISTINCT branch_id) FROM sales_ledger) AS active_branches,
       bw.best_branch, bw.worst_branch,
       (SELECT coalesce(sum(amount), 0) FROM expense_ledger) AS total_expenses,
       (SELECT coalesce(round_even(100.0 * count(membership_id) / nullif(count(*), 0), 1), 0.0) FROM sales_ledger) AS member_pct
FROM ({_BEST_WORST}) bw
"""


def operations_report(spark: SparkSession, folder: str, prefix: str = R.BRAND_PREFIX) -> DataFrame:
    t = _t(spark, folder)
    return R.operations_report(t.sales_ledger, t.expense_ledger, t.outlets, prefix)


OPERATIONS_REPORT_SQL = f"""
SELECT (SELECT coalesce(sum(total_amount), 0) FROM sales_ledger WHERE transaction_status = 'COMPLETED') AS revenue,
       (SELECT coalesce(sum(amount), 0) FROM expense_ledger) AS total_expenses,
       (SELECT count(*) FROM sales_ledger) AS n_transactions,
       (SELECT count(DISTINCT branch_id) FROM sales_ledger) AS active_branches,
       bw.best_branch, bw.worst_branch,
       (SELECT coalesce(round_even(100.0 * count_if(transaction_status = 'FAILED') / nullif(count(*), 0), 1), 0.0) FROM sales_ledger) AS failure_pct
FROM ({_BEST_WORST}) bw
"""


def sales_enriched(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    branches = branch_dimension(t.outlets, t.state_regions, strict=False)
    return R.sales_enriched(t.sales_ledger, branches)


SALES_ENRICHED_SQL = f"""
SELECT s.record_id, s.branch_id, b.branch_name, b.branch_manager, b.region
FROM sales_ledger s JOIN ({_REGION_OF_BRANCH}) b USING (branch_id)
"""


def expenses_enriched(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    branches = branch_dimension(t.outlets, t.state_regions, strict=False)
    return R.expenses_enriched(t.expense_ledger, branches)


EXPENSES_ENRICHED_SQL = f"""
SELECT e.record_id, e.branch_id, b.branch_name, b.region, e.amount
FROM expense_ledger e JOIN ({_REGION_OF_BRANCH}) b USING (branch_id)
"""


def branch_options(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.branch_options(t.sales_ledger, t.outlets)


BRANCH_OPTIONS_SQL = """
SELECT DISTINCT o.branch_name FROM outlets o
WHERE o.branch_name IS NOT NULL AND o.branch_id IN (SELECT branch_id FROM sales_ledger)
ORDER BY o.branch_name
"""


def filter_by_branch(spark: SparkSession, folder: str, branch_name: str = "All") -> DataFrame:
    t = _t(spark, folder)
    return R.filter_by_branch(t.sales_ledger, t.expense_ledger, t.outlets, branch_name)


FILTER_BY_BRANCH_SQL = """
SELECT 'sale' AS kind, record_id, branch_id FROM sales_ledger
UNION ALL
SELECT 'expense' AS kind, record_id, branch_id FROM expense_ledger
"""


def filter_by_period(spark: SparkSession, folder: str, period: str = "All", as_of=None) -> DataFrame:
    t = _t(spark, folder)
    return R.filter_by_period(t.sales_ledger, period, as_of).select(
        "record_id", "customer_arrival_time"
    )


FILTER_BY_PERIOD_SQL = """
SELECT record_id, customer_arrival_time FROM sales_ledger
"""


def item_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.item_order_counts(t.ledger_lines, t.sales_ledger, menu_dimension(t.menu_catalog))


ITEM_ORDER_COUNTS_SQL = """
SELECT l.menu_item_id, lower(trim(m.item_name)) AS item_name, count(DISTINCT l.record_id) AS n_orders
FROM ledger_lines l JOIN menu_catalog m USING (menu_item_id)
WHERE l.record_id IN (SELECT record_id FROM sales_ledger)
GROUP BY 1, 2 ORDER BY n_orders DESC, item_name
"""


def top_items_by_quantity(
    spark: SparkSession, folder: str, branch_id: str | None = None, limit: int = 8
) -> DataFrame:
    t = _t(spark, folder)
    return R.top_items_by_quantity(
        t.ledger_lines, t.sales_ledger, menu_dimension(t.menu_catalog), branch_id, limit
    )


TOP_ITEMS_BY_QUANTITY_SQL = """
SELECT l.menu_item_id, lower(trim(m.item_name)) AS item_name, sum(l.quantity) AS units
FROM ledger_lines l JOIN menu_catalog m USING (menu_item_id)
WHERE l.record_id IN (SELECT record_id FROM sales_ledger WHERE transaction_status = 'COMPLETED')
GROUP BY 1, 2 ORDER BY units DESC, item_name LIMIT 8
"""


def warehouse_scan(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.warehouse_scan(
        {
            "branches": t.outlets,
            "menu_items": t.menu_catalog,
            "sales": t.sales_ledger,
            "sales_items": t.ledger_lines,
            "expenses": t.expense_ledger,
        }
    )


WAREHOUSE_SCAN_SQL = """
SELECT 'branches' AS table_name, count(*) AS n_rows FROM outlets
UNION ALL SELECT 'menu_items', count(*) FROM menu_catalog
UNION ALL SELECT 'sales', count(*) FROM sales_ledger
UNION ALL SELECT 'sales_items', count(*) FROM ledger_lines
UNION ALL SELECT 'expenses', count(*) FROM expense_ledger
"""


def branch_dimension_job(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    t = _t(spark, folder)
    return branch_dimension(t.outlets, t.state_regions, strict=strict)


BRANCH_DIMENSION_SQL = _REGION_OF_BRANCH


def menu_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    return menu_dimension(_t(spark, folder).menu_catalog)


MENU_DIMENSION_SQL = """
SELECT menu_item_id, CAST(row_number() OVER (ORDER BY menu_item_id) - 1 AS INTEGER) AS menu_pos,
       lower(regexp_replace(item_name, '^\\s+|\\s+$', '', 'g')) AS item_name
FROM menu_catalog
"""


def branches_per_region(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.sources.dimensions import branches_per_region as per_region

    return per_region(branch_dimension_job(spark, folder, strict=False))


BRANCHES_PER_REGION_SQL = f"""
SELECT region, count(*) AS n_branches FROM ({_REGION_OF_BRANCH}) GROUP BY region
"""


def expense_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Where the network's money is spent: amount and share per expense category."""
    return R.expense_breakdown(_t(spark, folder).expense_ledger)


EXPENSE_BREAKDOWN_SQL = """
SELECT expense_category, sum(amount) AS amount,
       coalesce(100.0 * CAST(sum(amount) AS DOUBLE) / nullif(CAST((SELECT sum(amount) FROM expense_ledger) AS DOUBLE), 0), 0) AS amount_pct
FROM expense_ledger GROUP BY 1
"""


def network_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Profit of the whole network per month, and over all time."""
    t = _t(spark, folder)
    return R.network_profit(t.sales_ledger, t.expense_ledger)


NETWORK_PROFIT_SQL = """
WITH e AS (
  SELECT CAST(date_trunc('month', timezone('UTC', customer_arrival_time)) AS DATE) AS month, total_amount AS revenue, 0 AS spent
  FROM sales_ledger WHERE transaction_status = 'COMPLETED'
  UNION ALL
  SELECT CAST(date_trunc('month', expense_date) AS DATE), 0, amount FROM expense_ledger WHERE approval_status = 'APPROVED')
SELECT month, coalesce(sum(revenue), 0), coalesce(sum(spent), 0), coalesce(sum(revenue) - sum(spent), 0)
FROM e GROUP BY GROUPING SETS ((month), ())
"""


def branch_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How far a branch's stored figures can be trusted."""
    t = _t(spark, folder)
    return R.branch_data_quality(t.sales_ledger, t.outlets)


BRANCH_DATA_QUALITY_SQL = """
WITH s AS (
  SELECT branch_id, count(*) AS n, count(*) FILTER (WHERE order_items_typo_fixed) AS typos,
         count(*) FILTER (WHERE customer_departure_time < customer_arrival_time) AS negative,
         coalesce(sum(total_amount) FILTER (WHERE transaction_status = 'COMPLETED'), 0) AS revenue,
         coalesce(sum(total_amount) FILTER (WHERE transaction_status = 'COMPLETED' AND total_amount_imputed), 0) AS imputed
  FROM sales_ledger GROUP BY 1)
SELECT branch_id, branch_name, coalesce(n, 0), coalesce(typos, 0), coalesce(negative, 0), coalesce(revenue, 0), coalesce(imputed, 0),
       coalesce(100.0 * CAST(imputed AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0), 0)
FROM outlets LEFT JOIN s USING (branch_id)
"""


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Menu items that customers combine more often than chance."""
    t = _t(spark, folder)
    return R.items_bought_together(t.ledger_lines, t.sales_ledger, menu_dimension(t.menu_catalog))


ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH m AS ({MENU_DIMENSION_SQL}),
     l AS (SELECT DISTINCT record_id, menu_item_id FROM ledger_lines JOIN m USING (menu_item_id)
           WHERE record_id IN (SELECT record_id FROM sales_ledger WHERE transaction_status = 'COMPLETED')),
     c AS (SELECT menu_item_id, count(*) AS n FROM l GROUP BY 1)
SELECT a.menu_item_id, b.menu_item_id, any_value(ma.item_name), any_value(mb.item_name), count(*),
       count(*) * CAST((SELECT count(DISTINCT record_id) FROM l) AS DOUBLE) / (any_value(ca.n) * CAST(any_value(cb.n) AS DOUBLE))
FROM l a JOIN l b ON a.record_id = b.record_id AND a.menu_item_id < b.menu_item_id
JOIN m ma ON ma.menu_item_id = a.menu_item_id JOIN m mb ON mb.menu_item_id = b.menu_item_id
JOIN c ca ON ca.menu_item_id = a.menu_item_id JOIN c cb ON cb.menu_item_id = b.menu_item_id
GROUP BY 1, 2
"""


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by branch, region and network, per week and in all."""
    t = _t(spark, folder)
    return R.revenue_cube(t.sales_ledger, branch_dimension(t.outlets, t.state_regions, strict=False))


REVENUE_CUBE_SQL = f"""
WITH b AS (SELECT o.branch_id, coalesce(s.region, 'Other') AS region
           FROM outlets o LEFT JOIN state_regions s ON regexp_replace(o.state, '^\\s+|\\s+$', '', 'g') = s.state),
     s AS (SELECT branch_id, region, CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS week_start, total_amount
           FROM (SELECT *, {_UTC_DAY} AS d FROM sales_ledger WHERE transaction_status = 'COMPLETED') LEFT JOIN b USING (branch_id))
SELECT 'branch', 'week', region, branch_id, week_start, sum(total_amount), count(*) FROM s GROUP BY region, branch_id, week_start
UNION ALL SELECT 'branch', 'all', region, branch_id, NULL, sum(total_amount), count(*) FROM s GROUP BY region, branch_id
UNION ALL SELECT 'region', 'week', region, NULL, week_start, sum(total_amount), count(*) FROM s GROUP BY region, week_start
UNION ALL SELECT 'region', 'all', region, NULL, NULL, sum(total_amount), count(*) FROM s GROUP BY region
UNION ALL SELECT 'network', 'week', NULL, NULL, week_start, sum(total_amount), count(*) FROM s GROUP BY week_start
UNION ALL SELECT 'network', 'all', NULL, NULL, NULL, sum(total_amount), count(*) FROM s HAVING count(*) > 0
"""


def peak_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """The most guests that each branch had at once, per day."""
    return guests_at_once(_t(spark, folder).sales_ledger)


#: The number of guests can only be greatest at an arrival or at midnight.
PEAK_OCCUPANCY_SQL = """
WITH g AS (SELECT branch_id, epoch_us(customer_arrival_time) AS a, epoch_us(customer_departure_time) AS d FROM sales_ledger
           WHERE customer_departure_time > customer_arrival_time),
     t AS (SELECT DISTINCT branch_id, day, greatest(a, day * 86400000000) AS moment
           FROM (SELECT *, unnest(range(a // 86400000000, (d - 1) // 86400000000 + 1)) AS day FROM g)),
     n AS (SELECT t.branch_id, t.day, t.moment, count(*) AS n FROM t JOIN g ON t.branch_id = g.branch_id AND g.a <= t.moment AND t.moment < g.d GROUP BY ALL)
SELECT branch_id, DATE '1970-01-01' + CAST(day AS INTEGER), max(n), make_timestamp(arg_min(moment, (-n, moment)))
FROM n GROUP BY branch_id, day
"""


def member_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many loyalty members come back in the months after their first purchase."""
    return R.member_retention(_t(spark, folder).sales_ledger)


MEMBER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT membership_id, CAST(date_trunc('month', {_UTC_DAY}) AS DATE) AS month FROM sales_ledger
           WHERE transaction_status = 'COMPLETED' AND regexp_matches(membership_id, '[^\\s]')),
     c AS (SELECT membership_id, min(month) AS cohort FROM a GROUP BY membership_id),
     n AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER), count(*), any_value(size), count(*) / any_value(size)
FROM a JOIN c USING (membership_id) JOIN n USING (cohort) GROUP BY cohort, month
"""


def median_history(spark: SparkSession, folder: str) -> DataFrame:
    """The typical sale of each branch over the last week, month and quarter, from summaries written per day."""
    path = f"{new_run_dir(spark, 'median_history')}/daily_summaries"
    daily_summaries(_t(spark, folder).sales_ledger).write.parquet(path)
    return median_of_periods(spark.read.parquet(path))
