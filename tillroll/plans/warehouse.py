"""Loading a run into the warehouse tables.

The five stored tables are ``branches``, ``menu_items``, ``sales``,
``sales_items`` and ``expenses``.  A load prepares the run's rows in the
stored types, checks every warehouse rule first, merges each table on its
key (:mod:`tillroll.operators.merge`) and publishes all five tables
together under a new run directory, finishing with a ``_PUBLISHED`` marker;
readers take only published runs, so a failed run publishes nothing.  By
default any broken rule fails the load before anything is written; in
quarantine mode the offending records (and their item lines) are set aside
in a ``quarantine`` table and the rest is loaded.

Merged tables are written before anything downstream reads them, which also
cuts the lineage: item lines attach to the sale ids *as stored*.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import MONEY, RATE, to_decimal
from tillroll.operators import constraints as C
from tillroll.operators import imputation as I
from tillroll.operators import items as IT
from tillroll.operators import records as REC
from tillroll.operators.changes import row_changes
from tillroll.operators.merge import FIRST_PLACE, LAST_PLACE, collapse, is_small_run, split_touched, upsert, with_places
from tillroll.session import new_run_dir
from tillroll.sources import landing as L
from tillroll.sources import tables as TB
from tillroll.sources.dimensions import branch_dimension, menu_dimension

SALES_COLUMNS = [
    "record_id",
    "transaction_id",
    "batch_id",
    "branch_id",
    "membership_id",
    "order_channel",
    "order_subtotal",
    "discount_applied",
    "total_amount",
    "payment_method",
    "transaction_status",
    "order_source",
    "customer_arrival_time",
    "customer_departure_time",
    "ingested_at",
    "order_items_typo_fixed",
    "total_amount_imputed",
    "imputation_method",
]
SALES_UPDATABLE = [
    "total_amount",
    "transaction_status",
    "payment_method",
    "order_subtotal",
    "discount_applied",
    "total_amount_imputed",
    "imputation_method",
]
SALES_INSERT_ONLY = [c for c in SALES_COLUMNS if c not in SALES_UPDATABLE and c != "transaction_id"]

EXPENSE_COLUMNS = [
    "record_id",
    "batch_id",
    "branch_id",
    "expense_category",
    "amount",
    "currency",
    "raised_by",
    "approved_by",
    "paid_by",
    "approval_status",
    "expense_date",
    "ingested_at",
]
EXPENSE_UPDATABLE = ["amount", "approval_status", "approved_by", "paid_by"]
EXPENSE_INSERT_ONLY = [c for c in EXPENSE_COLUMNS if c not in EXPENSE_UPDATABLE and c != "record_id"]

BRANCH_COLUMNS = ["branch_id", "branch_name", "city", "state", "address", "branch_manager", "region"]
LINE_COLUMNS = ["record_id", "menu_item_id", "quantity", "sales_item_id"]
SOURCE_ORDER = ["file_path", "seq"]
DEFAULT_CURRENCY = "NGN"
PUBLISHED_MARKER = "_PUBLISHED"


class ConstraintViolationError(ValueError):
    """A load found rows that break warehouse rules."""


# ------------------------------------------------------------------ run sources


def cleaned_sale_rows(sales: DataFrame, menu: DataFrame, corrections: DataFrame | None = None) -> DataFrame:
    """Typed SALE rows after the formula fill and item cleaning."""
    return IT.clean_order_items(I.impute_algebraic(sales), menu, corrections=corrections)


def sales_source(cleaned: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Cleaned sale rows with a transaction id, in stored types, plus order columns."""
    order = order or SOURCE_ORDER
    flags = {"order_items_typo_fixed", "total_amount_imputed"}
    cols = []
    for c in SALES_COLUMNS:
        if c in ("order_subtotal", "total_amount"):
            cols.append(to_decimal(F.col(c), MONEY).alias(c))
        elif c == "discount_applied":
            cols.append(to_decimal(F.col(c), RATE).alias(c))
        elif c in flags:
            cols.append(F.coalesce(F.col(c), F.lit(False)).alias(c))
        else:
            cols.append(F.col(c))
    extra = [F.col(c) for c in order if c not in SALES_COLUMNS]
    return cleaned.filter(F.col("transaction_id").isNotNull()).select(*extra, *cols)


def expenses_source(expenses: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Typed EXPENSE rows in stored types, plus order columns."""
    order = order or SOURCE_ORDER
    cols = []
    for c in EXPENSE_COLUMNS:
        if c == "amount":
            cols.append(to_decimal(F.col(c), MONEY).alias(c))
        elif c == "currency":
            cols.append(F.coalesce(F.col(c), F.lit(DEFAULT_CURRENCY)).alias(c))
        else:
            cols.append(F.col(c))
    extra = [F.col(c) for c in order if c not in EXPENSE_COLUMNS]
    return expenses.select(*extra, *cols)


# ------------------------------------------------------------------ merges


def _stored(target: DataFrame, columns: list[str], places: bool) -> DataFrame:
    """The stored columns, with the places that earlier runs kept."""
    return target.select(*columns, *[c for c in (FIRST_PLACE, LAST_PLACE) if places and c in target.columns])


def upsert_sales(
    target: DataFrame, source: DataFrame, order: list[str] | None = None, places: bool = False, late_inserts: bool = True, small_run: bool = False
) -> DataFrame:
    merged = upsert(
        _stored(target, SALES_COLUMNS, places),
        source,
        ["transaction_id"],
        order or SOURCE_ORDER,
        SALES_INSERT_ONLY,
        SALES_UPDATABLE,
        places,
        late_inserts,
        small_run,
    )
    return _stored(merged, SALES_COLUMNS, places)


def upsert_expenses(
    target: DataFrame, source: DataFrame, order: list[str] | None = None, places: bool = False, late_inserts: bool = True, small_run: bool = False
) -> DataFrame:
    merged = upsert(
        _stored(target, EXPENSE_COLUMNS, places),
        source,
        ["record_id"],
        order or SOURCE_ORDER,
        EXPENSE_INSERT_ONLY,
        EXPENSE_UPDATABLE,
        places,
        late_inserts,
        small_run,
    )
    return _stored(merged, EXPENSE_COLUMNS, places)


def upsert_branches(target: DataFrame, branches: DataFrame) -> DataFrame:
    return upsert(
        target.select(*BRANCH_COLUMNS),
        branches,
        ["branch_id"],
        ["branch_id"],
        [],
        [c for c in BRANCH_COLUMNS if c != "branch_id"],
    ).select(*BRANCH_COLUMNS)


def empty_branches(spark: SparkSession) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in BRANCH_COLUMNS])
    return spark.createDataFrame([], schema)


def stored_menu(menu_catalog: DataFrame) -> DataFrame:
    """The stored menu: ids with lower-cased, stripped names."""
    return menu_dimension(menu_catalog).select("menu_item_id", "item_name")


def insert_menu_items(target: DataFrame, menu: DataFrame, extra_names: list[str] | None = None) -> DataFrame:
    """Insert names not yet stored with new ids, in first-appearance order.

    ``menu`` is the menu dimension (its order is ``menu_pos``); extra names
    follow it in list order.  Existing ids never change.
    """
    from pyspark.sql import Window

    from tillroll.functions.text import strip

    spark = target.sparkSession
    source = menu.select(F.lit(0).alias("_part"), F.col("menu_pos").cast("bigint").alias("_pos"), "item_name")
    if extra_names:
        extras = spark.createDataFrame(
            [(1, i, n) for i, n in enumerate(extra_names)], "_part int, _pos bigint, item_name string"
        ).select("_part", "_pos", F.lower(strip(F.col("item_name"))).alias("item_name"))
        source = source.unionByName(extras)
    first_seen = source.groupBy("item_name").agg(F.min(F.struct("_part", "_pos")).alias("_at"))
    new = first_seen.join(target.select("item_name"), "item_name", "left_anti")
    top = target.agg(F.coalesce(F.max("menu_item_id"), F.lit(0)).alias("_max"))
    numbered = new.crossJoin(F.broadcast(top)).select(
        (F.col("_max") + F.row_number().over(Window.orderBy("_at"))).cast("int").alias("menu_item_id"),
        "item_name",
    )
    return target.select("menu_item_id", "item_name").unionByName(numbered)


def item_lines_source(
    cleaned: DataFrame,
    menu: DataFrame,
    order: list[str] | None = None,
    corrections: DataFrame | None = None,
    menu_items: DataFrame | None = None,
) -> DataFrame:
    """Order lines of the run's sales resolved to menu ids (unresolved skipped).

    The ids are those of the stored ``menu_items``, else of ``menu``.
    """
    carried = [c for c in dict.fromkeys([*(order or SOURCE_ORDER), "transaction_id"]) if c not in SOURCE_ORDER]
    # Copies of a record share (file_path, seq) and carry identical lines; one
    # of each is enough.  The sales are shuffled before they are split into
    # lines, by transaction, as their stored record ids are joined next.
    keyed = cleaned.where(F.col("transaction_id").isNotNull()).select(*carried, *SOURCE_ORDER, "order_items")
    sales = keyed.repartition("transaction_id").dropDuplicates(["transaction_id", *SOURCE_ORDER])
    lines = IT.corrected_lines(sales, menu, corrections=corrections, carried=carried)
    ids = (menu if menu_items is None else menu_items).select(F.col("item_name").alias("corrected"), "menu_item_id")
    return lines.join(ids, "corrected")


def upsert_sales_items(
    target: DataFrame, lines: DataFrame, stored_sales: DataFrame, order: list[str] | None = None, places: bool = False, small_run: bool = False
) -> DataFrame:
    """Merge resolved lines into the stored lines on (record_id, menu_item_id).

    Lines attach to the record id stored for their transaction; the last
    line's quantity wins; stored lines are never deleted; new pairs get
    fresh ids above the current greatest one.  With ``places`` a late line
    does not replace the quantity of a later one.
    """
    order = [*(order or SOURCE_ORDER), "pos"]
    ids, _ = split_touched(stored_sales.select("transaction_id", "record_id"), lines.select("transaction_id").distinct(), small_run)
    attached = lines.join(ids, "transaction_id", "inner")
    incoming = collapse(attached, ["record_id", "menu_item_id"], order, [], ["quantity"], places)
    key = ["record_id", "menu_item_id"]
    columns = [*LINE_COLUMNS, LAST_PLACE] if places else LINE_COLUMNS
    current = (with_places(target, order, attached) if places else target).select(*columns)
    touched, rest = split_touched(current, incoming.select(*key), small_run)
    known = touched.withColumnsRenamed({"quantity": "_quantity", LAST_PLACE: "_place"})
    merged = incoming.withColumn("_incoming", F.lit(True)).join(known, key, "full_outer")
    kept = F.col("_incoming").isNull()
    if places:
        kept = kept | F.coalesce(F.col(LAST_PLACE) < F.col("_place"), F.lit(False))
    top = current.agg(F.coalesce(F.max("sales_item_id"), F.lit(0)).cast("bigint").alias("_max"))
    # Only new pairs draw a number.
    fresh = F.col("_max") + F.lit(1) + F.monotonically_increasing_id()
    values = {
        "quantity": F.when(kept, F.col("_quantity")).otherwise(F.col("quantity")),
        "sales_item_id": F.when(F.col("sales_item_id").isNull(), fresh).otherwise(F.col("sales_item_id")),
    }
    if places:
        values[LAST_PLACE] = F.when(kept, F.col("_place")).otherwise(F.col(LAST_PLACE))
    return merged.crossJoin(F.broadcast(top)).select(*[values.get(c, F.col(c)).alias(c) for c in columns]).unionByName(rest)


def follow_moved_sales(lines: DataFrame, before: DataFrame, source: DataFrame, after: DataFrame, order: list[str], path: str) -> DataFrame:
    """Stored lines, moved along with sales whose record id a late record has changed."""
    if FIRST_PLACE not in before.columns:
        return lines
    first = source.groupBy("transaction_id").agg(F.min(F.struct(*order)).alias("_first"))
    late = before.join(first, "transaction_id").where(F.col("_first") < F.col(FIRST_PLACE))
    late = late.select("transaction_id", "record_id")
    new = after.select("transaction_id", F.col("record_id").alias("_record_id"))
    moved = _write(late.join(new, "transaction_id").where("record_id != _record_id").drop("transaction_id"), path)
    if moved.isEmpty():
        return lines
    joined = lines.join(moved, "record_id", "left").withColumn("record_id", F.coalesce("_record_id", "record_id"))
    return joined.select(*lines.columns)


# ------------------------------------------------------------------ the load


@dataclass
class RunInputs:
    """A run's typed records and the reference and stored tables it loads into.

    Without stored branches and menu items the load starts these tables anew.
    """

    records: DataFrame
    outlets: DataFrame
    state_regions: DataFrame
    menu_catalog: DataFrame
    sales: DataFrame
    lines: DataFrame
    expenses: DataFrame
    order: list[str] | None = None
    branches: DataFrame | None = None
    menu_items: DataFrame | None = None

    def known_branches(self) -> DataFrame:
        """Ids of the registry and of the branches stored earlier."""
        ids = self.outlets.select("branch_id")
        return ids if self.branches is None else ids.union(self.branches.select("branch_id"))


def inputs_from_folder(spark: SparkSession, folder: str) -> RunInputs:
    t = TB.Tables(spark, folder)
    return RunInputs(
        records=L.typed_records(t.feed_records),
        outlets=t.outlets,
        state_regions=t.state_regions,
        menu_catalog=t.menu_catalog,
        sales=t.sales_ledger,
        lines=t.ledger_lines,
        expenses=t.expense_ledger,
    )


def _keyed_sales(cleaned_sales: DataFrame) -> DataFrame:
    """Sale rows with a transaction id, as the rules read them."""
    def flag(name: str) -> F.Column:
        # Item cleaning never leaves the typo flag null, so rows checked
        # before cleaning may go without it.
        return F.coalesce(F.col(name), F.lit(False)) if name in cleaned_sales.columns else F.lit(False)

    return cleaned_sales.filter(F.col("transaction_id").isNotNull()).withColumns(
        {"order_items_typo_fixed": flag("order_items_typo_fixed"), "total_amount_imputed": flag("total_amount_imputed")}
    )


def run_violations(inputs: RunInputs, cleaned_sales: DataFrame) -> DataFrame:
    """Broken rules of the run's sale source rows and expense rows.

    Values are checked as delivered (doubles), before the decimal cast, so
    an oversized amount breaks its range rule rather than turning null.
    """
    return C.constraint_violations(_keyed_sales(cleaned_sales), REC.expenses_of(inputs.records), inputs.known_branches())


def records_to_hold(inputs: RunInputs, sales: DataFrame) -> DataFrame:
    """Every record that breaks a rule, once, with all its fields and an array of its rules.

    A corrected record can go into a later load as it stands.
    """
    fields = [*SOURCE_ORDER, *L.RECORD_FIELDS, "total_amount_imputed", "imputation_method"]
    sides = [
        C.with_rules(_keyed_sales(sales), inputs.known_branches(), C.sale_rules),
        C.with_rules(REC.expenses_of(inputs.records), inputs.known_branches(), C.expense_rules),
    ]
    held = [s.where(F.size("rules") > 0).select(*[c for c in fields if c in s.columns], "rules") for s in sides]
    return held[0].unionByName(held[1], allowMissingColumns=True)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_warehouse(
    inputs: RunInputs,
    run_dir: str,
    quarantine: bool = False,
    cleaned_sales: DataFrame | None = None,
    corrections: DataFrame | None = None,
    late_inserts: bool = True,
) -> dict[str, DataFrame]:
    """Load one run into new copies of the five tables under ``run_dir``.

    Sales, item lines and expenses keep the places of the records that set
    their values (:mod:`tillroll.operators.merge`), so a record that arrives
    late never undoes a later one.
    Returns the published tables (read back from ``run_dir``).  Raises
    :class:`ConstraintViolationError` before writing anything when a rule is
    broken and ``quarantine`` is off.
    """
    spark = inputs.records.sparkSession
    menu = menu_dimension(inputs.menu_catalog)
    # No rule reads what item cleaning changes, so the check comes first.
    to_check = I.impute_algebraic(REC.sales_of(inputs.records)) if cleaned_sales is None else cleaned_sales
    if quarantine:
        held = _write(records_to_hold(inputs, to_check), f"{run_dir}/quarantine")
    else:
        held = None
        bad = run_violations(inputs, to_check)
        shown = bad.limit(20).collect()
        if shown:
            raise ConstraintViolationError(
                f"{bad.count()} broken warehouse rules, nothing was loaded; among them: "
                + "; ".join(f"{r['file_path']}#{r['seq']} {r['rule']}" for r in shown)
            )
    if corrections is None:
        corrections = _write(
            IT.name_corrections_of(REC.sales_of(inputs.records), menu), f"{run_dir}/work/item_corrections"
        )

    def keep(rows: DataFrame, rules_for) -> DataFrame:
        # A row's own values decide, so nothing is joined with the quarantine.
        return rows if held is None else C.without_faults(rows, inputs.known_branches(), rules_for)

    order = inputs.order or SOURCE_ORDER
    small = is_small_run(inputs.records, inputs.sales)
    good_sales = keep(_keyed_sales(to_check), C.sale_rules)
    good_expenses = keep(REC.expenses_of(inputs.records), C.expense_rules)

    out: dict[str, DataFrame] = {}
    branches = branch_dimension(inputs.outlets, inputs.state_regions, strict=False)
    stored_branches = empty_branches(spark) if inputs.branches is None else inputs.branches
    out["branches"] = _write(upsert_branches(stored_branches, branches), f"{run_dir}/branches")
    menu_items = stored_menu(inputs.menu_catalog) if inputs.menu_items is None else inputs.menu_items
    out["menu_items"] = _write(insert_menu_items(menu_items, menu), f"{run_dir}/menu_items")
    source = sales_source(IT.clean_order_items(good_sales, menu, corrections=corrections) if cleaned_sales is None else good_sales, order)
    out["sales"] = _write(upsert_sales(inputs.sales, source, order, True, late_inserts, small), f"{run_dir}/sales")
    stored_lines = inputs.lines
    if late_inserts:
        stored_lines = follow_moved_sales(stored_lines, inputs.sales, source, out["sales"], order, f"{run_dir}/work/moved_sales")
    lines = item_lines_source(good_sales, menu, order, corrections, out["menu_items"])
    out["sales_items"] = _write(upsert_sales_items(stored_lines, lines, out["sales"], order, True, small), f"{run_dir}/sales_items")
    out["expenses"] = _write(
        upsert_expenses(inputs.expenses, expenses_source(good_expenses, order), order, True, late_inserts, small), f"{run_dir}/expenses"
    )
    if held is not None:
        out["quarantine"] = held
    spark.createDataFrame([(run_dir,)], "run string").write.mode("errorifexists").json(
        f"{run_dir}/{PUBLISHED_MARKER}"
    )
    return out


def cleaned_csv_schemas() -> tuple[T.StructType, T.StructType]:
    """Schemas of the cleaned sales and expenses CSV folders a cleaning run saves."""
    typed = {f.name: f.dataType for f in L.TYPED_RECORD_SCHEMA.fields}
    lineage = [T.StructField("file_path", T.StringType()), T.StructField("seq", T.IntegerType())]
    sale_fields = [*L.SHARED_FIELDS, *L.SALE_FIELDS]
    sales = T.StructType(
        lineage
        + [T.StructField(c, typed[c]) for c in sale_fields]
        + [
            T.StructField("order_items_clean", T.StringType()),
            T.StructField("order_items_typo_fixed", T.BooleanType()),
            T.StructField("total_amount_imputed", T.BooleanType()),
            T.StructField("imputation_method", T.StringType()),
            T.StructField("imputation_flagged_implausible", T.BooleanType()),
        ]
    )
    expenses = T.StructType(lineage + [T.StructField(c, typed[c]) for c in [*L.SHARED_FIELDS, *L.EXPENSE_FIELDS]])
    return sales, expenses


def load_from_cleaned_csv(
    spark: SparkSession,
    csv_folder: str,
    stored: RunInputs,
    run_dir: str,
    quarantine: bool = False,
) -> dict[str, DataFrame]:
    """Load the cleaned sales and expenses a cleaning run saved as CSV.

    ``csv_folder`` holds ``sales/`` and ``expenses/`` as written by the
    cleaning run; ``stored`` supplies the reference and stored tables (its
    ``records`` are ignored).
    """
    from tillroll.sources.sinks import read_csv

    sales_schema, expense_schema = cleaned_csv_schemas()
    sales = read_csv(spark, f"{csv_folder}/sales", sales_schema)
    expenses = read_csv(spark, f"{csv_folder}/expenses", expense_schema)

    def as_records(df: DataFrame) -> DataFrame:
        cols = [
            F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in L.TYPED_RECORD_SCHEMA.fields
        ]
        return df.select("file_path", "seq", *cols)

    records = as_records(sales).unionByName(as_records(expenses))
    inputs = RunInputs(
        records=records,
        outlets=stored.outlets,
        state_regions=stored.state_regions,
        menu_catalog=stored.menu_catalog,
        sales=stored.sales,
        lines=stored.lines,
        expenses=stored.expenses,
    )
    return load_warehouse(inputs, run_dir, quarantine=quarantine, cleaned_sales=sales)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# ------------------------------------------------------------------ jobs over a data folder


UPSERT_BRANCHES_SQL = """
SELECT o.branch_id, o.branch_name, o.city, o.state, o.address, o.branch_manager,
       coalesce(s.region, 'Other') AS region
FROM outlets o LEFT JOIN state_regions s ON regexp_replace(o.state, '^\\s+|\\s+$', '', 'g') = s.state
"""

INSERT_MENU_ITEMS_SQL = """
SELECT menu_item_id, lower(regexp_replace(item_name, '^\\s+|\\s+$', '', 'g')) AS item_name FROM menu_catalog
"""

UPSERT_EXPENSES_SQL = """
WITH src AS (
  SELECT file_path, seq, record_id, batch_id, branch_id, expense_category,
         CAST(round(amount, 2) AS DECIMAL(10,2)) AS amount, coalesce(currency, 'NGN') AS currency,
         raised_by, approved_by, paid_by, approval_status,
         CASE WHEN regexp_full_match(expense_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(expense_date AS DATE) END AS expense_date,
         CASE WHEN regexp_full_match(ingested_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN try_cast(ingested_at AS TIMESTAMPTZ) END AS ingested_at
  FROM feed_records WHERE record_type = 'EXPENSE'),
first AS (SELECT record_id, arg_min(struct_pack(batch_id, branch_id, expense_category, currency, raised_by, expense_date, ingested_at), (file_path, seq)) AS f,
                 arg_max(struct_pack(amount, approved_by, paid_by, approval_status), (file_path, seq)) AS l
          FROM src GROUP BY record_id)
SELECT e.record_id, e.batch_id, e.branch_id, e.expense_category,
       CASE WHEN f.record_id IS NULL THEN e.amount ELSE f.l.amount END AS amount, e.currency, e.raised_by,
       CASE WHEN f.record_id IS NULL THEN e.approved_by ELSE f.l.approved_by END AS approved_by,
       CASE WHEN f.record_id IS NULL THEN e.paid_by ELSE f.l.paid_by END AS paid_by,
       CASE WHEN f.record_id IS NULL THEN e.approval_status ELSE f.l.approval_status END AS approval_status,
       e.expense_date, e.ingested_at
FROM expense_ledger e LEFT JOIN first f USING (record_id)
UNION ALL
SELECT f.record_id, f.f.batch_id, f.f.branch_id, f.f.expense_category, f.l.amount, f.f.currency, f.f.raised_by,
       f.l.approved_by, f.l.paid_by, f.l.approval_status, f.f.expense_date, f.f.ingested_at
FROM first f WHERE f.record_id NOT IN (SELECT record_id FROM expense_ledger)
"""


def upsert_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's cleaned sales into its stored sales; writes and returns the table."""
    inputs = inputs_from_folder(spark, folder)
    menu = menu_dimension(inputs.menu_catalog)
    run_dir = new_run_dir(spark, "upsert_sales")
    sales = REC.sales_of(inputs.records)
    corrections = _write(IT.name_corrections_of(sales, menu), f"{run_dir}/work/item_corrections")
    cleaned = cleaned_sale_rows(sales, menu, corrections)
    return _write(upsert_sales(inputs.sales, sales_source(cleaned)), f"{run_dir}/sales")


def upsert_sales_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the item lines of the folder's sales; writes and returns the lines table."""
    inputs = inputs_from_folder(spark, folder)
    menu = menu_dimension(inputs.menu_catalog)
    run_dir = new_run_dir(spark, "upsert_sales_items")
    sales = REC.sales_of(inputs.records)
    corrections = _write(IT.name_corrections_of(sales, menu), f"{run_dir}/work/item_corrections")
    stored = _write(upsert_sales(inputs.sales, sales_source(cleaned_sale_rows(sales, menu, corrections))), f"{run_dir}/sales")
    # The lines are read from the delivered text with the same corrections.
    lines = item_lines_source(sales, menu, corrections=corrections)
    return _write(upsert_sales_items(inputs.lines, lines, stored), f"{run_dir}/sales_items")


def upsert_expenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's expense records; writes and returns the expenses table."""
    inputs = inputs_from_folder(spark, folder)
    merged = upsert_expenses(inputs.expenses, expenses_source(REC.expenses_of(inputs.records)))
    return _write(merged, f"{new_run_dir(spark, 'upsert_expenses')}/expenses")


def upsert_branches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the registry (with regions) into an empty branches table; writes and returns it."""
    t = TB.Tables(spark, folder)
    branches = branch_dimension(t.outlets, t.state_regions, strict=False)
    return _write(upsert_branches(empty_branches(spark), branches), f"{new_run_dir(spark, 'upsert_branches')}/branches")


def insert_menu_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Insert unseen menu names into the stored menu; writes and returns it."""
    t = TB.Tables(spark, folder)
    menu = insert_menu_items(stored_menu(t.menu_catalog), menu_dimension(t.menu_catalog))
    return _write(menu, f"{new_run_dir(spark, 'insert_menu_items')}/menu_items")


def constraint_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Broken rules of the folder's feed as a load would check them.

    The rules read the formula-filled totals but nothing that item cleaning
    changes, so the check skips the cleaning.
    """
    inputs = inputs_from_folder(spark, folder)
    return run_violations(inputs, I.impute_algebraic(REC.sales_of(inputs.records)))


def violations_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """How often each warehouse rule is broken by the folder's feed."""
    return C.violations_by_rule(constraint_violations_job(spark, folder))


def violations_sql(feed: str = "feed_records") -> str:
    """The rule check as SQL over ``feed``, built from the same rule lists."""
    ts = (
        "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
        "(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})') THEN try_cast({c} AS TIMESTAMPTZ) END"
    )
    sale_view = (
        "SELECT file_path, seq, record_type, record_id, transaction_id, batch_id, branch_id, membership_id, "
        "order_channel, order_subtotal, discount_applied, payment_method, transaction_status, order_source, "
        "CASE WHEN total_amount IS NULL AND order_subtotal IS NOT NULL AND discount_applied IS NOT NULL "
        "THEN order_subtotal * (1 - discount_applied) ELSE total_amount END AS total_amount, "
        f"{ts.format(c='customer_arrival_time')} AS customer_arrival_time, "
        f"{ts.format(c='customer_departure_time')} AS customer_departure_time, "
        f"{ts.format(c='ingested_at')} AS ingested_at, false AS order_items_typo_fixed, false AS total_amount_imputed "
        f"FROM {feed} WHERE record_type = 'SALE' AND transaction_id IS NOT NULL"
    )
    expense_view = (
        "SELECT file_path, seq, record_type, record_id, batch_id, branch_id, expense_category, amount, currency, "
        "raised_by, approved_by, paid_by, approval_status, "
        "CASE WHEN regexp_full_match(expense_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(expense_date AS DATE) END AS expense_date, "
        f"{ts.format(c='ingested_at')} AS ingested_at FROM {feed} WHERE record_type = 'EXPENSE'"
    )

    def rules(not_null, enums, money, max_len, extra):
        out = [(f"{c} IS NULL", f"{c}:not_null") for c in not_null]
        out += [(f"{c} NOT IN ({', '.join(repr(v) for v in vals)})", f"{c}:enum") for c, vals in enums.items()]
        out += [(f"({c} < 0 OR {c} >= {C.MONEY_LIMIT})", f"{c}:range") for c in money]
        out += [(f"length({c}) > {n}", f"{c}:length") for c, n in max_len.items()]
        out += extra
        out.append(("branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM outlets)", "branch_id:foreign_key"))
        return out

    sale_rules = rules(
        C.SALE_NOT_NULL, C.SALE_ENUMS, ["order_subtotal", "total_amount"], C.SALE_MAX_LENGTH,
        [("(discount_applied < 0 OR discount_applied > 1)", "discount_applied:range")],
    )
    expense_rules = rules(
        C.EXPENSE_NOT_NULL, C.EXPENSE_ENUMS, ["amount"], C.EXPENSE_MAX_LENGTH,
        [("length(currency) <> 3", "currency:length")],
    )
    parts = [f"SELECT file_path, seq, record_type, '{name}' AS rule FROM ({sale_view}) WHERE {cond}" for cond, name in sale_rules]
    parts += [f"SELECT file_path, seq, record_type, '{name}' AS rule FROM ({expense_view}) WHERE {cond}" for cond, name in expense_rules]
    return "\nUNION ALL\n".join(parts)


#: The rule check as SQL over the feed and the registry (built from the same rule lists).
CONSTRAINT_VIOLATIONS_SQL = violations_sql()

VIOLATIONS_BY_RULE_SQL = f"""
SELECT record_type, rule, count(*) AS n_violations, count(DISTINCT (file_path, seq)) AS n_records
FROM ({CONSTRAINT_VIOLATIONS_SQL}) GROUP BY record_type, rule
ORDER BY n_violations DESC, record_type, rule
"""


def load_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine-mode load of the folder's feed; row counts of the published tables."""
    inputs = inputs_from_folder(spark, folder)
    tables = load_warehouse(inputs, new_run_dir(spark, "warehouse"), quarantine=True)
    return table_counts(tables)


def table_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, change, changed_columns) between two versions of the warehouse."""
    tables = {
        "branches": (["branch_id"], BRANCH_COLUMNS),
        "menu_items": (["menu_item_id"], ["menu_item_id", "item_name"]),
        "sales": (["transaction_id"], SALES_COLUMNS),
        "sales_items": (["record_id", "menu_item_id"], LINE_COLUMNS),
        "expenses": (["record_id"], EXPENSE_COLUMNS),
    }
    found = None
    for table, (key, columns) in tables.items():
        name = F.concat_ws(":", *[F.col(c).cast("string") for c in key])
        one = row_changes(before[table], after[table], key, columns, name).select(F.lit(table).alias("table_name"), "*")
        found = one if found is None else found.union(one)
    return found


def warehouse_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What a quarantine-mode load of the folder's feed changes in the stored tables."""
    inputs = inputs_from_folder(spark, folder)
    before = {
        "branches": empty_branches(spark),
        "menu_items": stored_menu(inputs.menu_catalog),
        "sales": inputs.sales,
        "sales_items": inputs.lines,
        "expenses": inputs.expenses,
    }
    return table_changes(before, load_warehouse(inputs, new_run_dir(spark, "warehouse"), quarantine=True))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What a quarantine-mode load of the whole feed does with the records of each batch file.

    A record is ignored (neither sale nor expense), unkeyed (a sale without a
    transaction id), quarantined, superseded by a later record with its key,
    or current.  The five counts add up to the file's records.
    """
    inputs = inputs_from_folder(spark, folder)
    listing = TB.Tables(spark, folder).feed_files
    records = inputs.records.join(listing.where("records_present").select("file_path"), "file_path", "left_semi")
    sale, expense = (F.coalesce(F.col("record_type") == tag, F.lit(False)) for tag in (REC.SALE, REC.EXPENSE))
    read = records.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(~sale & ~expense).alias("n_ignored"),
        F.count_if(sale & F.col("transaction_id").isNull()).alias("n_unkeyed"),
    )
    sales = C.with_rules(_keyed_sales(I.impute_algebraic(REC.sales_of(records))), inputs.outlets, C.sale_rules)
    expenses = C.with_rules(REC.expenses_of(records), inputs.outlets, C.expense_rules)
    checked = sales.select(*SOURCE_ORDER, "record_type", F.col("transaction_id").alias("key"), "rules").union(
        expenses.select(*SOURCE_ORDER, "record_type", F.col("record_id").alias("key"), "rules")
    )
    good = F.size("rules") == 0
    outcome = checked.groupBy("file_path").agg(F.count_if(~good).alias("n_quarantined"), F.count_if(good).alias("_good"))
    latest = checked.where(good).groupBy("record_type", "key").agg(F.max(F.struct(*SOURCE_ORDER)).alias("_last"))
    current = latest.groupBy(F.col("_last.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("n_current"))
    joined = listing.select("file_path", "batch_id")
    for counts in (read, outcome, current):
        joined = joined.join(counts, "file_path", "left")
    return joined.na.fill(0).select(
        "file_path", "batch_id", "n_records", "n_ignored", "n_unkeyed", "n_quarantined",
        (F.col("_good") - F.col("n_current")).alias("n_superseded"), "n_current",
    )


LOAD_RECONCILIATION_SQL = f"""
WITH r AS (
    SELECT r.*, CASE record_type WHEN 'SALE' THEN transaction_id ELSE record_id END AS key,
           CASE WHEN record_type IS NULL OR record_type NOT IN ('SALE', 'EXPENSE') THEN 'ignored'
                WHEN record_type = 'SALE' AND transaction_id IS NULL THEN 'unkeyed'
                WHEN (file_path, seq) IN (SELECT (file_path, seq) FROM ({CONSTRAINT_VIOLATIONS_SQL})) THEN 'quarantined'
                ELSE 'good' END AS outcome
    FROM feed_records r WHERE file_path IN (SELECT file_path FROM feed_files WHERE records_present)),
o AS (SELECT *, row_number() OVER (PARTITION BY outcome, record_type, key ORDER BY file_path DESC, seq DESC) AS age FROM r)
SELECT f.file_path, f.batch_id, count(outcome), count(*) FILTER (outcome = 'ignored'), count(*) FILTER (outcome = 'unkeyed'),
       count(*) FILTER (outcome = 'quarantined'), count(*) FILTER (outcome = 'good' AND age > 1),
       count(*) FILTER (outcome = 'good' AND age = 1)
FROM feed_files f LEFT JOIN o USING (file_path) GROUP BY f.file_path, f.batch_id
"""


def quarantine_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Records a load would hold back, per branch as delivered and broken rule."""
    t = TB.Tables(spark, folder)
    branch_of = t.feed_records.select("file_path", "seq", "branch_id").dropDuplicates(["file_path", "seq"])
    counts = (
        constraint_violations_job(spark, folder)
        .join(branch_of, ["file_path", "seq"])
        .groupBy("branch_id", "rule")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    managers = t.outlets.select("branch_id", "branch_name", "branch_manager")
    return counts.join(managers, "branch_id", "left").select("branch_id", "branch_name", "branch_manager", "rule", "n_records")


QUARANTINE_BY_BRANCH_SQL = f"""
SELECT b.branch_id, any_value(o.branch_name), any_value(o.branch_manager), v.rule, count(*) AS n_records
FROM ({CONSTRAINT_VIOLATIONS_SQL}) v
JOIN (SELECT DISTINCT file_path, seq, branch_id FROM feed_records) b USING (file_path, seq)
LEFT JOIN outlets o ON o.branch_id = b.branch_id
GROUP BY b.branch_id, v.rule
"""
