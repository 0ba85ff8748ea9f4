"""Giving quarantined records a second chance.

Many records break a rule only by the spelling of a code: small letters or a
stray space.  Reloading corrects the codes of the written quarantine table,
checks the same rules again and merges what passes into the stored tables.  As
these keep the place of the record that set their values, a reloaded record
never undoes what came after it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import strip
from tillroll.operators import constraints as C
from tillroll.operators import items as IT
from tillroll.operators import records as REC
from tillroll.plans import warehouse as W
from tillroll.session import new_run_dir
from tillroll.sources import landing as L
from tillroll.sources.dimensions import menu_dimension

CODES = ["branch_id", "order_channel", "payment_method", "transaction_status", "order_source", "approval_status"]


def reload_quarantined(quarantine: DataFrame, stored: W.RunInputs, run_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Reload what passes after correction; returns (report, published tables).

    ``quarantine`` is the table that an earlier load wrote, ``stored`` names
    the tables to merge into (its ``records`` are ignored).  The report has one
    row per quarantined record with the rules that it broke before and breaks
    after the correction.  Records that still break a rule go to the new
    quarantine table as they were delivered, so reloading that table again
    changes nothing.
    """
    rows = quarantine.withColumnRenamed("rules", "rules_before").withColumn("delivered", F.struct(*CODES))
    rows = rows.withColumns({c: F.upper(strip(F.col(c))) for c in CODES}).withColumn("order_items_typo_fixed", F.lit(False))
    sides = [
        C.with_rules(rows.where(F.col("record_type") == tag), stored.known_branches(), rules)
        for tag, rules in ((REC.SALE, C.sale_rules), (REC.EXPENSE, C.expense_rules))
    ]
    checked = W._write(sides[0].unionByName(sides[1]).withColumnRenamed("rules", "rules_after"), f"{run_dir}/work/checked")

    passes = F.size("rules_after") == 0
    left = checked.where(~passes).withColumns({c: F.col("delivered")[c] for c in CODES}).withColumnRenamed("rules_before", "rules")
    held = W._write(left.select(*quarantine.columns), f"{run_dir}/quarantine")

    good = checked.where(passes)
    records = good.select(*W.SOURCE_ORDER, *L.RECORD_FIELDS)
    menu = menu_dimension(stored.menu_catalog)
    sales = good.where(F.col("record_type") == REC.SALE).drop("order_items_typo_fixed", "rules_before", "rules_after", "delivered")
    corrections = W._write(IT.name_corrections_of(sales, menu), f"{run_dir}/work/item_corrections")
    cleaned = W._write(IT.clean_order_items(sales, menu, corrections=corrections), f"{run_dir}/work/cleaned_sales")
    tables = W.load_warehouse(replace(stored, records=records), run_dir, cleaned_sales=cleaned, corrections=corrections, late_inserts=False)
    report = checked.select(*W.SOURCE_ORDER, "record_type", "rules_before", "rules_after", passes.alias("reloaded"))
    return report, {**tables, "quarantine": held}


def reload_quarantined_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's feed, then reload what its quarantine holds back for spelling only."""
    inputs = W.inputs_from_folder(spark, folder)
    tables = W.load_warehouse(inputs, new_run_dir(spark, "warehouse"), quarantine=True)
    return reload_quarantined(tables["quarantine"], stored_after(inputs, tables), new_run_dir(spark, "reload"))[0]


def stored_after(inputs: W.RunInputs, tables: dict[str, DataFrame]) -> W.RunInputs:
    """The inputs of a next run, on top of the tables that a load published."""
    return replace(
        inputs,
        sales=tables["sales"],
        lines=tables["sales_items"],
        expenses=tables["expenses"],
        branches=tables["branches"],
        menu_items=tables["menu_items"],
    )


_CORRECTED = ", ".join(f"upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) AS {c}" for c in CODES)
_RULES = "SELECT file_path, seq, list_sort(list(DISTINCT rule)) AS rules FROM ({}) GROUP BY file_path, seq"

RELOAD_QUARANTINED_SQL = f"""
WITH earlier AS ({_RULES.format(W.CONSTRAINT_VIOLATIONS_SQL)}),
     later AS ({_RULES.format(W.violations_sql(f"(SELECT * REPLACE ({_CORRECTED}) FROM feed_records)"))})
SELECT file_path, seq, record_type, e.rules, coalesce(l.rules, []), l.rules IS NULL
FROM feed_records JOIN earlier e USING (file_path, seq) LEFT JOIN later l USING (file_path, seq)
"""
