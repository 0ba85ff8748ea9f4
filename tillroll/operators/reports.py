"""Report aggregations over stored sales and expenses.

Every function takes DataFrames and returns a DataFrame; a scalar figure is
a one-row frame.  Revenue counts only completed sales (failed sales also
carry totals) and is summed as decimals, so the result does not depend on
partitioning.  Each side of a comparison is aggregated before it is
matched, so no row is counted twice, and every aggregate is a partial
(map-side) aggregation followed by one shuffle on its group key; a hot
branch costs one pre-aggregated row per task, not its raw rows.
One-row summaries are attached with a cross join against a single row,
whose size is fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import pct
from tillroll.functions.text import is_blank
from tillroll.functions.timestamps import minutes_between, utc_date, utc_instant, week_start

COMPLETED = "COMPLETED"
FAILED = "FAILED"
BRAND_PREFIX = "Ember Kitchen "
NO_BRANCH = "N/A"


def zero_money() -> Column:
    return F.lit(0).cast("decimal(20,2)")


def is_completed() -> Column:
    return F.col("transaction_status") == F.lit(COMPLETED)


def completed(sales: DataFrame) -> DataFrame:
    return sales.filter(is_completed())


def strip_brand(name: Column, prefix: str = BRAND_PREFIX) -> Column:
    """Remove every occurrence of the brand prefix from a branch name."""
    return F.replace(name, F.lit(prefix), F.lit(""))


def _names(outlets: DataFrame) -> DataFrame:
    return outlets.select("branch_id", "branch_name")


def branch_revenue(sales: DataFrame) -> DataFrame:
    """Completed revenue per branch, for branches with a completed sale."""
    return completed(sales).groupBy("branch_id").agg(F.sum("total_amount").alias("revenue"))


# ---------------------------------------------------------------- totals


def total_revenue(sales: DataFrame) -> DataFrame:
    return completed(sales).agg(
        F.coalesce(F.sum("total_amount"), zero_money()).alias("total_revenue")
    )


def average_order_value(sales: DataFrame) -> DataFrame:
    return completed(sales).agg(
        F.coalesce(F.avg(F.col("total_amount").cast("double")), F.lit(0.0)).alias(
            "average_order_value"
        )
    )


def failed_transactions(sales: DataFrame) -> DataFrame:
    n_failed = F.count_if(F.col("transaction_status") == F.lit(FAILED))
    return sales.agg(
        n_failed.alias("n_failed"), pct(n_failed, F.count(F.lit(1))).alias("failed_pct")
    )


def total_expenses(expenses: DataFrame) -> DataFrame:
    return expenses.agg(F.coalesce(F.sum("amount"), zero_money()).alias("total_expenses"))


def member_vs_walkin(sales: DataFrame) -> DataFrame:
    members = F.count("membership_id")
    rows = F.count(F.lit(1))
    return sales.agg(
        members.alias("members"),
        (rows - members).alias("walk_ins"),
        pct(members, rows).alias("member_pct"),
    )


def avg_dwell_time(sales: DataFrame) -> DataFrame:
    dwell = minutes_between(F.col("customer_arrival_time"), F.col("customer_departure_time"))
    return (
        sales.select(dwell.alias("dwell"))
        .filter(F.col("dwell") > 0)
        .agg(F.coalesce(F.bround(F.avg("dwell"), 1), F.lit(0.0)).alias("avg_dwell_minutes"))
    )


def imputation_summary(sales: DataFrame) -> DataFrame:
    imputed = F.col("total_amount_imputed") == F.lit(True)
    method = F.col("imputation_method")
    n_rows = F.count(F.lit(1))
    n_imputed = F.count_if(imputed)
    return sales.agg(
        n_rows.alias("n_rows"),
        n_imputed.alias("n_imputed"),
        pct(n_imputed, n_rows).alias("imputed_pct"),
        F.count_if(imputed & (method == "algebraic")).alias("n_algebraic"),
        F.count_if(imputed & (method == "regression")).alias("n_regression"),
        F.count_if(imputed & (method == "branch_median_fallback")).alias("n_branch_median"),
    )


# ---------------------------------------------------------------- per group


def revenue_by_branch(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    return (
        branch_revenue(sales)
        .join(_names(outlets), "branch_id", "left")
        .select("branch_id", "branch_name", "revenue")
        .orderBy(F.desc("revenue"), "branch_id")
    )


def revenue_by_region(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Completed revenue per region; ``branches`` is the branch dimension."""
    per_branch = branch_revenue(sales)
    return (
        per_branch.join(branches.select("branch_id", "region"), "branch_id", "inner")
        .groupBy("region")
        .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
        .orderBy(F.desc("revenue"), "region")
    )


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).orderBy(F.desc(name), key)


def payment_method_split(sales: DataFrame) -> DataFrame:
    return _count_by(sales, "payment_method", "n_sales")


def order_channel_split(sales: DataFrame) -> DataFrame:
    return _count_by(sales, "order_channel", "n_sales")


def transaction_status_counts(sales: DataFrame) -> DataFrame:
    return _count_by(sales, "transaction_status", "n_sales")


def expense_category_counts(expenses: DataFrame) -> DataFrame:
    return _count_by(expenses, "expense_category", "n_expenses")


def expense_approval_split(expenses: DataFrame) -> DataFrame:
    """Number and exact amount of stored expenses per approval status."""
    return (
        expenses.groupBy("approval_status")
        .agg(F.count(F.lit(1)).alias("n_expenses"), F.sum("amount").alias("amount"))
        .orderBy(F.desc("n_expenses"), "approval_status")
    )


def revenue_vs_expenses(
    sales: DataFrame, expenses: DataFrame, outlets: DataFrame, all_registered: bool = False
) -> DataFrame:
    revenue = branch_revenue(sales)
    spent = expenses.groupBy("branch_id").agg(F.sum("amount").alias("expenses"))
    sides = revenue.join(spent, "branch_id", "full_outer")
    if all_registered:
        sides = _names(outlets).join(sides, "branch_id", "left")
    else:
        sides = sides.join(_names(outlets), "branch_id", "left")
    return sides.select(
        "branch_id",
        "branch_name",
        F.coalesce("revenue", zero_money()).alias("revenue"),
        F.coalesce("expenses", zero_money()).alias("expenses"),
    )


def membership_penetration(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    per_branch = sales.groupBy("branch_id").agg(
        pct(F.count("membership_id"), F.count(F.lit(1))).alias("member_pct")
    )
    return (
        per_branch.join(_names(outlets), "branch_id", "left")
        .select("branch_id", "branch_name", "member_pct")
        .orderBy(F.desc("member_pct"), "branch_id")
    )


def discount_usage_rate(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    per_branch = sales.groupBy("branch_id").agg(
        F.count_if(F.col("discount_applied") > 0).alias("_discounted"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return _names(outlets).join(per_branch, "branch_id", "left").select(
        "branch_id",
        "branch_name",
        F.try_divide(F.col("_discounted").cast("double"), F.col("_rows").cast("double")).alias(
            "discount_rate"
        ),
    )


def dwell_time_by_branch(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    dwell = minutes_between(F.col("customer_arrival_time"), F.col("customer_departure_time"))
    per_branch = (
        sales.select("branch_id", dwell.alias("dwell"))
        .filter(F.col("dwell") > 0)
        .groupBy("branch_id")
        .agg(F.avg("dwell").alias("_avg"), F.count(F.lit(1)).alias("n_sales"))
    )
    return (
        per_branch.join(_names(outlets), "branch_id", "left")
        .select(
            "branch_id",
            "branch_name",
            F.round(F.col("_avg"), 2).alias("avg_dwell_minutes"),
            "n_sales",
        )
        .orderBy(F.desc("avg_dwell_minutes"), "branch_id")
    )


def weekly_revenue(sales: DataFrame) -> DataFrame:
    week = week_start(utc_date(F.col("customer_arrival_time")))
    return (
        completed(sales)
        .groupBy(week.alias("week_start"))
        .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("n_sales"))
        .orderBy("week_start")
    )


def revenue_cube(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Revenue and completed sales by branch, region and network, per week and over all time.

    One pass over the sales gives all six combinations.  ``place`` and
    ``period`` say what a row adds up, so a region that is null because the
    branch is unknown stays apart from a total.
    """
    week = week_start(utc_date(F.col("customer_arrival_time")))
    placed = completed(sales).join(branches.select("branch_id", "region"), "branch_id", "left")
    placed = placed.select("region", "branch_id", week.alias("week_start"), "total_amount")
    places = [["region", "branch_id"], ["region"], []]
    total = placed.groupingSets([s for p in places for s in (p, [*p, "week_start"])], "region", "branch_id", "week_start").agg(
        F.when(F.grouping("branch_id") == 0, "branch").when(F.grouping("region") == 0, "region").otherwise("network").alias("place"),
        F.when(F.grouping("week_start") == 0, "week").otherwise("all").alias("period"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.count("*").alias("n_sales"),
    )
    return total.where("n_sales > 0").select("place", "period", "region", "branch_id", "week_start", "revenue", "n_sales")


def daily_revenue(sales: DataFrame) -> DataFrame:
    day = utc_date(F.col("customer_arrival_time"))
    return (
        completed(sales)
        .groupBy(day.alias("day"), "branch_id")
        .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("n_sales"))
        .orderBy("day", "branch_id")
    )


def revenue_by_payment_method(sales: DataFrame) -> DataFrame:
    return (
        completed(sales)
        .groupBy("payment_method")
        .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("n_sales"))
        .orderBy(F.desc("revenue"), "payment_method")
    )


def revenue_by_order_channel(sales: DataFrame) -> DataFrame:
    """Completed revenue and sale count per order channel, highest first."""
    return (
        completed(sales)
        .groupBy("order_channel")
        .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("n_sales"))
        .orderBy(F.desc("revenue"), "order_channel")
    )


def profit_by_branch(sales: DataFrame, expenses: DataFrame, outlets: DataFrame) -> DataFrame:
    revenue = branch_revenue(sales)
    approved = (
        expenses.filter(F.col("approval_status") == "APPROVED")
        .groupBy("branch_id")
        .agg(F.sum("amount").alias("approved_expenses"))
    )
    rev = F.coalesce("revenue", zero_money())
    spent = F.coalesce("approved_expenses", zero_money())
    return (
        _names(outlets)
        .join(revenue, "branch_id", "left")
        .join(approved, "branch_id", "left")
        .select(
            "branch_id",
            "branch_name",
            rev.alias("revenue"),
            spent.alias("approved_expenses"),
            (rev - spent).cast("decimal(21,2)").alias("profit"),
        )
    )


def imputed_revenue_share(sales: DataFrame) -> DataFrame:
    per_method = completed(sales).groupBy("imputation_method").agg(
        F.sum("total_amount").alias("revenue")
    )
    total = per_method.agg(F.sum("revenue").alias("_all"))
    return per_method.crossJoin(F.broadcast(total)).select(
        "imputation_method",
        "revenue",
        pct(F.col("revenue"), F.col("_all"), 2).alias("revenue_pct"),
    )


def dwell_vs_order_size(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean positive dwell by order size (units in the sale's item lines)."""
    sizes = lines.groupBy("record_id").agg(F.sum("quantity").cast("bigint").alias("_units"))
    dwell = minutes_between(F.col("customer_arrival_time"), F.col("customer_departure_time"))
    return (
        sales.select("record_id", dwell.alias("dwell"))
        .filter(F.col("dwell") > 0)
        .join(sizes, "record_id", "left")
        .groupBy(F.coalesce("_units", F.lit(0).cast("bigint")).alias("order_size"))
        .agg(F.avg("dwell").alias("avg_dwell_minutes"), F.count(F.lit(1)).alias("n_sales"))
        .orderBy("order_size")
    )


def category_shares(sales: DataFrame, column: str = "payment_method") -> DataFrame:
    """Share of each value of ``column``, with the largest and smallest marked."""
    counts = sales.groupBy(F.col(column).alias("category")).agg(F.count(F.lit(1)).alias("n"))
    summary = counts.agg(
        F.sum("n").alias("_all"),
        F.count(F.lit(1)).alias("n_categories"),
        F.min_by("category", F.struct((-F.col("n")).alias("k"), F.col("category"))).alias("_largest"),
        F.min_by("category", F.struct(F.col("n").alias("k"), F.col("category"))).alias("_smallest"),
    )
    return counts.crossJoin(F.broadcast(summary)).select(
        "category",
        "n",
        pct(F.col("n"), F.col("_all")).alias("share_pct"),
        F.col("category").eqNullSafe(F.col("_largest")).alias("is_largest"),
        F.col("category").eqNullSafe(F.col("_smallest")).alias("is_smallest"),
        "n_categories",
    )


# ---------------------------------------------------------------- rankings


def _ranked(per_branch: DataFrame, outlets: DataFrame, order: list[Column], n: int, prefix: str):
    top = per_branch.orderBy(*order).limit(n)
    return (
        top.join(_names(outlets), "branch_id", "left")
        .select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "branch_id",
            strip_brand(F.col("branch_name"), prefix).alias("branch_name"),
            "revenue",
        )
        .orderBy("rank")
    )


def top_branches(sales: DataFrame, outlets: DataFrame, n: int = 5, prefix: str = BRAND_PREFIX):
    return _ranked(branch_revenue(sales), outlets, [F.desc("revenue"), F.asc("branch_id")], n, prefix)


def bottom_branches(sales: DataFrame, outlets: DataFrame, n: int = 5, prefix: str = BRAND_PREFIX):
    return _ranked(branch_revenue(sales), outlets, [F.asc("revenue"), F.asc("branch_id")], n, prefix)


def best_and_worst(per_branch: DataFrame, outlets: DataFrame, prefix: str = BRAND_PREFIX) -> DataFrame:
    """One row: best and worst branch names by revenue, ties by branch_id."""
    named = per_branch.join(_names(outlets), "branch_id", "left").select(
        "revenue", "branch_id", strip_brand(F.col("branch_name"), prefix).alias("name")
    )
    return named.agg(
        F.coalesce(
            F.min_by("name", F.struct((-F.col("revenue")).alias("r"), F.col("branch_id"))),
            F.lit(NO_BRANCH),
        ).alias("best_branch"),
        F.coalesce(
            F.min_by("name", F.struct(F.col("revenue").alias("r"), F.col("branch_id"))),
            F.lit(NO_BRANCH),
        ).alias("worst_branch"),
    )


def best_and_worst_branch(sales: DataFrame, outlets: DataFrame, prefix: str = BRAND_PREFIX):
    return best_and_worst(branch_revenue(sales), outlets, prefix)


# ---------------------------------------------------------------- page reports


def _top_by_count(df: DataFrame, key: str, alias: str) -> DataFrame:
    """One row with the key of most rows, ties by key; null when empty."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(
        F.min_by(key, F.struct((-F.col("_n")).alias("n"), F.col(key))).alias(alias)
    )


def branch_report(
    sales: DataFrame, lines: DataFrame, menu: DataFrame, branch_id: str | None = None
) -> DataFrame:
    """Headline figures for one branch, or the network when branch_id is None.

    ``menu`` is the menu dimension (normalised names).
    """
    scope = sales if branch_id is None else sales.filter(F.col("branch_id") == branch_id)
    done = is_completed()
    headline = scope.agg(
        F.coalesce(F.sum(F.when(done, F.col("total_amount"))), zero_money()).alias("revenue"),
        F.count(F.lit(1)).alias("n_transactions"),
        F.coalesce(F.avg(F.when(done, F.col("total_amount").cast("double"))), F.lit(0.0)).alias(
            "avg_order_value"
        ),
        F.count_if(F.col("transaction_status") == F.lit(FAILED)).alias("n_failed"),
    )
    scope_lines = lines.join(scope.select("record_id"), "record_id", "left_semi").join(
        menu.select("menu_item_id", "item_name"), "menu_item_id", "inner"
    )
    top_item = _top_by_count(scope_lines, "item_name", "top_item")
    top_method = _top_by_count(scope, "payment_method", "top_payment_method")
    return headline.crossJoin(top_item).crossJoin(top_method)


def regional_report(
    sales: DataFrame, expenses: DataFrame, outlets: DataFrame, prefix: str = BRAND_PREFIX
) -> DataFrame:
    headline = sales.agg(
        F.coalesce(F.sum(F.when(is_completed(), F.col("total_amount"))), zero_money()).alias("revenue"),
        F.count_distinct("branch_id").alias("active_branches"),
        pct(F.count("membership_id"), F.count(F.lit(1))).alias("member_pct"),
    )
    ranks = best_and_worst(branch_revenue(sales), outlets, prefix)
    spent = total_expenses(expenses)
    return headline.crossJoin(ranks).crossJoin(spent).select(
        "revenue", "active_branches", "best_branch", "worst_branch", "total_expenses", "member_pct"
    )


def operations_report(
    sales: DataFrame, expenses: DataFrame, outlets: DataFrame, prefix: str = BRAND_PREFIX
) -> DataFrame:
    rows = F.count(F.lit(1))
    headline = sales.agg(
        F.coalesce(F.sum(F.when(is_completed(), F.col("total_amount"))), zero_money()).alias("revenue"),
        rows.alias("n_transactions"),
        F.count_distinct("branch_id").alias("active_branches"),
        pct(F.count_if(F.col("transaction_status") == F.lit(FAILED)), rows).alias("failure_pct"),
    )
    ranks = best_and_worst(branch_revenue(sales), outlets, prefix)
    spent = total_expenses(expenses)
    return headline.crossJoin(spent).crossJoin(ranks).select(
        "revenue",
        "total_expenses",
        "n_transactions",
        "active_branches",
        "best_branch",
        "worst_branch",
        "failure_pct",
    )


# ---------------------------------------------------------------- selections


def sales_enriched(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Stored sales with branch name, manager and region (inner on branch id)."""
    return sales.select("record_id", "branch_id").join(
        branches.select("branch_id", "branch_name", "branch_manager", "region"), "branch_id", "inner"
    ).select("record_id", "branch_id", "branch_name", "branch_manager", "region")


def expenses_enriched(expenses: DataFrame, branches: DataFrame) -> DataFrame:
    """Stored expenses with branch name and region (inner on branch id)."""
    return expenses.select("record_id", "branch_id", "amount").join(
        branches.select("branch_id", "branch_name", "region"), "branch_id", "inner"
    ).select("record_id", "branch_id", "branch_name", "region", "amount")


def branch_options(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    """Names of registered branches that have sales, sorted."""
    return (
        _names(outlets)
        .join(sales.select("branch_id"), "branch_id", "left_semi")
        .select("branch_name")
        .filter(F.col("branch_name").isNotNull())
        .distinct()
        .orderBy("branch_name")
    )


def filter_by_branch(
    sales: DataFrame, expenses: DataFrame, outlets: DataFrame, branch_name: str = "All"
) -> DataFrame:
    """Sales and expenses of the branch with this exact name, or all with 'All'."""
    both = sales.select(F.lit("sale").alias("kind"), "record_id", "branch_id").unionByName(
        expenses.select(F.lit("expense").alias("kind"), "record_id", "branch_id")
    )
    if branch_name == "All":
        return both
    chosen = outlets.filter(F.col("branch_name") == F.lit(branch_name)).select("branch_id")
    return both.join(chosen, "branch_id", "left_semi").select("kind", "record_id", "branch_id")


PERIOD_DAYS = {"1W": 7, "1M": 30, "3M": 90}


def filter_by_period(sales: DataFrame, period: str = "All", as_of=None) -> DataFrame:
    """Sales whose customer arrived at or after the period's cutoff.

    period: All (no filter), Today (UTC midnight of as_of) or 1W / 1M / 3M
    (7, 30 or 90 days before as_of).  as_of defaults to the current time.
    There is no upper bound.
    """
    if period == "All":
        return sales
    now = utc_instant(as_of)
    if period == "Today":
        cutoff = F.timestamp_micros(
            F.floor(F.unix_micros(now) / F.lit(86_400_000_000)) * F.lit(86_400_000_000)
        )
    elif period in PERIOD_DAYS:
        cutoff = F.timestamp_micros(F.unix_micros(now) - F.lit(PERIOD_DAYS[period] * 86_400_000_000))
    else:
        raise ValueError(f"unknown period {period!r}")
    return sales.filter(F.col("customer_arrival_time") >= cutoff)


def item_order_counts(lines: DataFrame, sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Stored orders containing each menu item, any status."""
    return (
        lines.join(sales.select("record_id"), "record_id", "left_semi")
        .groupBy("menu_item_id")
        .agg(F.count_distinct("record_id").alias("n_orders"))
        .join(menu.select("menu_item_id", "item_name"), "menu_item_id", "inner")
        .select("menu_item_id", "item_name", "n_orders")
        .orderBy(F.desc("n_orders"), "item_name")
    )


def top_items_by_quantity(
    lines: DataFrame, sales: DataFrame, menu: DataFrame, branch_id: str | None = None, limit: int = 8
) -> DataFrame:
    """Menu items with the most units in completed sales, optionally of one branch."""
    scope = completed(sales)
    if branch_id is not None:
        scope = scope.filter(F.col("branch_id") == F.lit(branch_id))
    return (
        lines.join(scope.select("record_id"), "record_id", "left_semi")
        .groupBy("menu_item_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
        .join(menu.select("menu_item_id", "item_name"), "menu_item_id", "inner")
        .select("menu_item_id", "item_name", "units")
        .orderBy(F.desc("units"), "item_name")
        .limit(limit)
    )


def warehouse_scan(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each stored table."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def expense_breakdown(expenses: DataFrame) -> DataFrame:
    """Amount per category and its share of all expenses, any approval status."""
    amounts = expenses.groupBy("expense_category").agg(F.sum("amount").alias("amount"))
    total = amounts.agg(F.sum("amount").alias("_total"))
    share = 100.0 * F.col("amount").cast("double") / F.col("_total").cast("double")
    return amounts.join(F.broadcast(total)).select(
        "expense_category",
        F.col("amount").cast("decimal(20,2)").alias("amount"),
        F.when(F.col("_total") != 0, share).otherwise(0.0).alias("amount_pct"),
    )


def network_profit(sales: DataFrame, expenses: DataFrame) -> DataFrame:
    """Completed revenue minus approved expenses per month, and in all (null month)."""
    approved = expenses.filter(F.col("approval_status") == "APPROVED")
    zero = F.lit(0).cast("decimal(20,2)")
    entries = (
        completed(sales)
        .groupBy(F.trunc(utc_date(F.col("customer_arrival_time")), "month").alias("month"))
        .agg(F.sum("total_amount").cast("decimal(20,2)").alias("revenue"))
        .withColumn("spent", zero)
        .unionByName(
            approved.groupBy(F.trunc("expense_date", "month").alias("month"))
            .agg(F.sum("amount").cast("decimal(20,2)").alias("spent"))
            .withColumn("revenue", zero)
        )
    )
    sums = [F.coalesce(F.sum(c), zero).cast("decimal(20,2)").alias(n) for c, n in (("revenue", "revenue"), ("spent", "approved_expenses"))]
    months = entries.groupBy("month").agg(*sums)
    whole = entries.agg(*sums).select(F.lit(None).cast("date").alias("month"), "revenue", "approved_expenses")
    return months.unionByName(whole).withColumn(
        "profit", (F.col("revenue") - F.col("approved_expenses")).cast("decimal(21,2)")
    )


def branch_data_quality(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    """Corrected orders, impossible visits and the imputed share of revenue per branch."""
    done = F.col("transaction_status") == "COMPLETED"
    count = lambda c: F.count(F.when(c, 1))
    money = lambda c: F.coalesce(F.sum(F.when(c, F.col("total_amount"))), zero_money())
    per_branch = sales.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("n_sales"),
        count(F.col("order_items_typo_fixed")).alias("n_typo_fixed"),
        count(F.col("customer_departure_time") < F.col("customer_arrival_time")).alias("n_negative_dwell"),
        money(done).alias("revenue"),
        money(done & F.col("total_amount_imputed")).alias("imputed_revenue"),
    )
    share = 100.0 * F.col("imputed_revenue").cast("double") / F.col("revenue").cast("double")
    return (
        _names(outlets)
        .join(per_branch, "branch_id", "left")
        .select(
            "branch_id",
            "branch_name",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_sales", "n_typo_fixed", "n_negative_dwell")],
            *[F.coalesce(c, zero_money()).cast("decimal(20,2)").alias(c) for c in ("revenue", "imputed_revenue")],
            F.when(F.col("revenue") != 0, share).otherwise(0.0).alias("imputed_revenue_pct"),
        )
    )


def items_bought_together(lines: DataFrame, sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of menu items in one completed order, with lift over chance.

    An order meets its own items only, so the pairs of an order are bounded by
    the menu.
    """
    names = menu.select("menu_item_id", F.col("item_name").alias("name"))
    baskets = (
        lines.join(completed(sales).select("record_id"), "record_id", "left_semi")
        .join(names.select("menu_item_id"), "menu_item_id", "left_semi")
        .groupBy("record_id")
        .agg(F.array_sort(F.collect_set("menu_item_id")).alias("items"))
    )
    singles = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n_item"))
    orders = baskets.agg(F.count(F.lit(1)).alias("n"))
    together = F.transform("items", lambda a, i: F.transform(F.slice("items", i + 2, F.size("items")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = baskets.select(F.explode(F.flatten(together)).alias("p")).groupBy("p").agg(F.count(F.lit(1)).alias("n_orders"))
    out = pairs.select(F.col("p.a").alias("item_a"), F.col("p.b").alias("item_b"), "n_orders").join(F.broadcast(orders))
    for side in "ab":
        known = singles.join(names, singles["item"] == names["menu_item_id"])
        out = out.join(known.select(F.col("item").alias(f"item_{side}"), F.col("name").alias(f"name_{side}"), F.col("n_item").alias(f"n_{side}")), f"item_{side}")
    lift = F.col("n_orders").cast("double") * F.col("n") / (F.col("n_a").cast("double") * F.col("n_b"))
    return out.select("item_a", "item_b", "name_a", "name_b", "n_orders", lift.alias("lift"))


def member_retention(sales: DataFrame) -> DataFrame:
    """Members active in each month since their first completed purchase, by the month of that purchase.

    Blank membership ids are no members; a member counts once a month.
    """
    month = F.trunc(utc_date(F.col("customer_arrival_time")), "month")
    bought = sales.where((F.col("transaction_status") == "COMPLETED") & F.col("customer_arrival_time").isNotNull() & ~is_blank(F.col("membership_id")))
    active = bought.select("membership_id", month.alias("month")).distinct()
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("membership_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("n_active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("n_active") / F.col("cohort_size"))
