"""Keyed merges against a row-at-a-time replay, and the rule checker."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tillroll.plans import warehouse as W


def replay(target_rows, source_rows, key, insert_only, updatable):
    """Apply source rows one at a time, in order, to a dict keyed table."""
    table = {r[key]: r.asDict() for r in target_rows}
    for r in source_rows:
        k = r[key]
        if k in table:
            for c in updatable:
                table[k][c] = r[c]
        else:
            table[k] = {c: r[c] for c in [key, *insert_only, *updatable]}
    return table


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return W.inputs_from_folder(spark, small_dir)


def test_sales_upsert_keeps_one_row_per_transaction(spark, inputs):
    menu = W.menu_dimension(inputs.menu_catalog)
    cleaned = W.cleaned_sale_rows(W.REC.sales_of(inputs.records), menu)
    merged = W.upsert_sales(inputs.sales, W.sales_source(cleaned))
    n, keys = merged.agg(F.count(F.lit(1)), F.count_distinct("transaction_id")).first()
    assert n == keys
    stored = {r.transaction_id: r.record_id for r in inputs.sales.collect()}
    for r in merged.collect():
        if r.transaction_id in stored:
            assert r.record_id == stored[r.transaction_id]
        assert r.order_items_typo_fixed is not None and r.total_amount_imputed is not None
    again = W.upsert_sales(merged, W.sales_source(cleaned))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_sales_upsert_last_row_wins_even_null(spark):
    cols = W.SALES_COLUMNS
    ts = dt.datetime(2026, 1, 1, 12, 0)
    base = dict(
        record_id="r-old", transaction_id="T1", batch_id="B", branch_id="BR-01", membership_id=None,
        order_channel="ONLINE", order_subtotal=100.0, discount_applied=0.0, total_amount=100.0,
        payment_method="CASH", transaction_status="FAILED", order_source="ONLINE",
        customer_arrival_time=ts, customer_departure_time=ts, ingested_at=ts,
        order_items_typo_fixed=False, total_amount_imputed=False, imputation_method=None,
    )
    schema = (
        "file_path string, seq int, record_id string, transaction_id string, batch_id string, branch_id string, "
        "membership_id string, order_channel string, order_subtotal double, discount_applied double, "
        "total_amount double, payment_method string, transaction_status string, order_source string, "
        "customer_arrival_time timestamp, customer_departure_time timestamp, ingested_at timestamp, "
        "order_items_typo_fixed boolean, total_amount_imputed boolean, imputation_method string"
    )
    first = dict(base, record_id="r-new", transaction_status="COMPLETED", total_amount=80.0)
    last = dict(base, record_id="r-newer", transaction_status="COMPLETED", total_amount=None, total_amount_imputed=None)
    source = spark.createDataFrame(
        [("b.json", 0, *[first[c] for c in cols]), ("b.json", 1, *[last[c] for c in cols])], schema
    )
    empty = W.sales_source(source).limit(0).select(*cols)
    merged = W.upsert_sales(empty, W.sales_source(source)).collect()
    assert len(merged) == 1
    row = merged[0]
    assert row.record_id == "r-new"  # insert-only from the first row
    assert row.total_amount is None and row.total_amount_imputed is False  # last row, null kept, flag defaulted


def test_items_merge_keeps_ids_and_last_quantity(spark):
    target = spark.createDataFrame([("r1", 1, 2, 10), ("r1", 2, 1, 11)], "record_id string, menu_item_id int, quantity int, sales_item_id bigint")
    stored_sales = spark.createDataFrame([("T1", "r1"), ("T2", "r2")], "transaction_id string, record_id string")
    lines = spark.createDataFrame(
        [("a", 0, 0, "T1", 1, 5), ("a", 0, 1, "T1", 1, 7), ("a", 1, 0, "T2", 3, 4), ("a", 2, 0, "T9", 3, 4)],
        "file_path string, seq int, pos int, transaction_id string, menu_item_id int, quantity int",
    )
    got = {(r.record_id, r.menu_item_id): (r.quantity, r.sales_item_id) for r in W.upsert_sales_items(target, lines, stored_sales).collect()}
    assert got[("r1", 1)] == (7, 10)
    assert got[("r1", 2)] == (1, 11)
    assert got[("r2", 3)][0] == 4 and got[("r2", 3)][1] > 11
    assert len(got) == 3


def test_menu_insert_appends_new_names(spark):
    target = spark.createDataFrame([(1, "coke"), (2, "zobo")], "menu_item_id int, item_name string")
    menu = spark.createDataFrame([(1, 0, "coke"), (2, 1, "zobo")], "menu_item_id int, menu_pos int, item_name string")
    got = W.insert_menu_items(target, menu, ["  Puff Puff ", "coke", "water", "puff puff"]).orderBy("menu_item_id").collect()
    assert [(r.menu_item_id, r.item_name) for r in got] == [(1, "coke"), (2, "zobo"), (3, "puff puff"), (4, "water")]


def test_load_fails_loudly_by_default_and_quarantines_on_request(spark, inputs):
    from tillroll.session import new_run_dir

    run = new_run_dir(spark, "test-load")
    with pytest.raises(W.ConstraintViolationError):
        W.load_warehouse(inputs, f"{run}/strict")
    strict = f"{run}/strict".replace("file:", "")
    assert not os.path.exists(strict)
    tables = W.load_warehouse(inputs, f"{run}/lenient", quarantine=True)
    assert set(tables) == {"branches", "menu_items", "sales", "sales_items", "expenses", "quarantine"}
    sales = tables["sales"].select(W.SALES_COLUMNS)
    assert sales.count() == sales.select("transaction_id").distinct().count()
    held = tables["quarantine"].select("file_path", "seq").distinct()
    menu = W.menu_dimension(inputs.menu_catalog)
    cleaned = W.cleaned_sale_rows(W.REC.sales_of(inputs.records), menu)
    kept = cleaned.join(held, ["file_path", "seq"], "left_anti")
    expected = W.upsert_sales(inputs.sales, W.sales_source(kept))
    assert sorted(map(tuple, sales.collect())) == sorted(map(tuple, expected.collect()))
    assert tables["quarantine"].filter(F.size("rules") == 0).count() == 0
    assert tables["quarantine"].count() == held.count()


def test_a_corrected_record_from_quarantine_can_be_loaded(spark, inputs):
    from dataclasses import replace

    from tillroll.session import new_run_dir

    # A made-up fault: the channel of one clean sale is misspelt.
    faults = W.run_violations(inputs, W.I.impute_algebraic(W.REC.sales_of(inputs.records)))
    clean = W.REC.sales_of(inputs.records).where("transaction_id is not null").join(faults, ["file_path", "seq"], "left_anti")
    bad = clean.orderBy("file_path", "seq").limit(1).withColumns({"order_channel": F.lit("phone "), "transaction_id": F.lit("T-MADE-UP")})
    tables = W.load_warehouse(replace(inputs, records=bad), new_run_dir(spark, "test-hold"), quarantine=True)
    held = tables["quarantine"]
    assert [r.rules for r in held.collect()] == [["order_channel:enum"]]
    assert tables["sales"].where("transaction_id = 'T-MADE-UP'").isEmpty()
    mended = held.withColumn("order_channel", F.upper(F.trim("order_channel"))).select(inputs.records.columns)
    again = W.load_warehouse(replace(inputs, records=mended), new_run_dir(spark, "test-reload"))
    assert [r.order_channel for r in again["sales"].where("transaction_id = 'T-MADE-UP'").collect()] == ["PHONE"]


def test_load_from_the_cleaned_csv_folder(spark, small_dir):
    from tillroll.plans import cleaning

    result = cleaning.run_cleaning(spark, small_dir, save=True)
    folder = result.sales.inputFiles()[0].rsplit("/cleaned_sales/", 1)[0] + "/output"
    stored = W.inputs_from_folder(spark, small_dir)
    from tillroll.session import new_run_dir

    tables = W.load_from_cleaned_csv(spark, folder, stored, new_run_dir(spark, "test-csv-load"), quarantine=True)
    sales = tables["sales"]
    assert sales.count() == sales.select("transaction_id").distinct().count()
    assert sales.count() >= stored.sales.count()
    cleaned_ids = {r.transaction_id for r in result.sales.select("transaction_id").collect() if r.transaction_id}
    held = tables["quarantine"].select("file_path", "seq").distinct()
    kept = {r.transaction_id for r in result.sales.join(held, ["file_path", "seq"], "left_anti").collect() if r.transaction_id}
    loaded = {r.transaction_id for r in sales.select("transaction_id").collect()}
    assert kept <= loaded and cleaned_ids


def test_rule_check_does_not_depend_on_item_cleaning(spark, inputs):
    menu = W.menu_dimension(inputs.menu_catalog)
    sales = W.REC.sales_of(inputs.records)
    cleaned = W.cleaned_sale_rows(sales, menu)
    filled = W.I.impute_algebraic(sales)
    a = sorted(map(tuple, W.run_violations(inputs, cleaned).collect()))
    b = sorted(map(tuple, W.run_violations(inputs, filled).collect()))
    assert a == b and a


def test_copies_of_a_record_do_not_multiply_item_lines(spark, inputs):
    menu = W.menu_dimension(inputs.menu_catalog)
    sales = W.REC.sales_of(inputs.records).limit(20)
    copies = sales.unionByName(sales).unionByName(sales)
    once = W.item_lines_source(W.cleaned_sale_rows(sales, menu), menu)
    thrice = W.item_lines_source(W.cleaned_sale_rows(copies, menu), menu)
    assert thrice.count() == once.count()


def test_menu_insert_replay_adds_nothing(spark):
    target = spark.createDataFrame([(1, "coke")], "menu_item_id int, item_name string")
    menu = spark.createDataFrame([(1, 0, "coke")], "menu_item_id int, menu_pos int, item_name string")
    once = W.insert_menu_items(target, menu, ["Water", "zobo"])
    twice = W.insert_menu_items(once, menu, ["Water", "zobo"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [(1, "coke"), (2, "water"), (3, "zobo")]


def test_reloaded_records_never_undo_later_ones(spark, inputs):
    from dataclasses import replace

    from tillroll.plans.quarantine import reload_quarantined, stored_after
    from tillroll.session import new_run_dir

    faults = W.run_violations(inputs, W.I.impute_algebraic(W.REC.sales_of(inputs.records)))
    clean = W.REC.sales_of(inputs.records).where("transaction_id is not null").join(faults, ["file_path", "seq"], "left_anti")
    good = clean.orderBy("file_path", "seq").limit(1)
    # Made-up copies of one clean sale: two misspelt ones around a good one, one for good, and one alone.
    made = [("f1", " T-A ", "cash", 1.0), ("f2", "T-A", "CASH", 2.0), ("f3", "T-B", " pos", 3.0), ("f4", "T-C", "card", 4.0), ("f5", "T-D", "CASH", 5.0), ("f6", "T-D", "Cash ", 6.0)]
    records = None
    for path, transaction, payment, total in made:
        row = good.withColumns({
            "file_path": F.lit(path), "record_id": F.lit(f"{path}-id"), "transaction_id": F.lit(transaction.strip()),
            "payment_method": F.lit(payment), "total_amount": F.lit(total), "order_items": F.lit("tea"),
        })
        records = row if records is None else records.unionByName(row)
    first = W.load_warehouse(replace(inputs, records=records), new_run_dir(spark, "test-hold"), quarantine=True)
    stored = stored_after(inputs, first)
    report, tables = reload_quarantined(first["quarantine"], stored, new_run_dir(spark, "test-reload"))
    assert {r.file_path: r.reloaded for r in report.collect()} == {"f1": True, "f3": True, "f4": False, "f6": True}
    values = {r.transaction_id: (r.record_id, float(r.total_amount)) for r in tables["sales"].where("transaction_id like 'T-_'").collect()}
    assert values == {"T-A": ("f2-id", 2.0), "T-B": ("f3-id", 3.0), "T-D": ("f5-id", 6.0)}
    assert [(r.payment_method, r.rules) for r in tables["quarantine"].collect()] == [("card", ["payment_method:enum"])]

    _, again = reload_quarantined(tables["quarantine"], stored_after(stored, tables), new_run_dir(spark, "test-reload"))
    for name, table in tables.items():
        assert sorted(map(str, again[name].collect())) == sorted(map(str, table.collect())), name


def test_stored_branches_and_menu_outlive_deliveries(spark, inputs):
    from dataclasses import replace

    from tillroll.plans.quarantine import stored_after
    from tillroll.session import new_run_dir

    first = W.load_warehouse(inputs, new_run_dir(spark, "test-first"), quarantine=True)
    fewer = replace(stored_after(inputs, first), outlets=inputs.outlets.where("branch_id != 'BR-01'"), menu_catalog=inputs.menu_catalog.where("menu_item_id > 3"))
    second = W.load_warehouse(fewer, new_run_dir(spark, "test-second"), quarantine=True)
    for name in ("branches", "menu_items", "sales", "expenses"):
        assert sorted(map(str, second[name].collect())) == sorted(map(str, first[name].collect())), name


def test_lines_follow_a_sale_that_takes_an_earlier_record_id(spark, tmp_path):
    place = "struct<file_path: string, seq: int>"
    before = spark.createDataFrame([("T1", "r2", ("f2", 0)), ("T2", "r9", None)], f"transaction_id string, record_id string, first_place {place}")
    after = spark.createDataFrame([("T1", "r1"), ("T2", "r9")], "transaction_id string, record_id string")
    source = spark.createDataFrame([("T1", "f1", 0), ("T2", "f1", 1)], "transaction_id string, file_path string, seq int")
    lines = spark.createDataFrame([(1, "r2", 5, 2), (2, "r9", 5, 1)], "sales_item_id bigint, record_id string, menu_item_id int, quantity int")
    moved = W.follow_moved_sales(lines, before, source, after, W.SOURCE_ORDER, str(tmp_path / "moved"))
    assert sorted(map(tuple, moved.collect())) == [(1, "r1", 5, 2), (2, "r9", 5, 1)]

    new = spark.createDataFrame([("T1", 5, 9, "f1", 0, 0), ("T2", 5, 7, "f3", 0, 0)], "transaction_id string, menu_item_id int, quantity int, file_path string, seq int, pos int")
    later = new.withColumns({"file_path": F.lit("f4"), "quantity": F.lit(4)})
    once = W.upsert_sales_items(moved, later, after, places=True)
    twice = W.upsert_sales_items(once, new, after, places=True)
    assert {(r.record_id, r.quantity) for r in twice.collect()} == {("r1", 4), ("r9", 4)}


def test_item_lines_are_merged_with_one_shuffle_of_each_table(spark, shuffles):
    target = spark.range(5).selectExpr("string(id) AS record_id", "int(id) AS menu_item_id", "1 AS quantity", "id AS sales_item_id")
    stored = spark.range(5).selectExpr("string(id) AS transaction_id", "string(id) AS record_id")
    lines = spark.range(9).selectExpr("string(id % 5) AS transaction_id", "'f' AS file_path", "int(id) AS seq", "0 AS pos", "int(id) AS menu_item_id", "2 AS quantity")
    merged = W.upsert_sales_items(target, lines, stored)
    # The run's lines move twice: to their sale's stored id, then to that id's lines.
    assert shuffles(merged) == 4
    assert merged.count() == merged.select("sales_item_id").distinct().count() == 9
