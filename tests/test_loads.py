"""Warehouse loads: round trips and idempotent merges."""

import uuid

from pyspark.sql import functions as F

from spendlens.config import work_dir
from spendlens.functions.text import upper_trim
from spendlens.operators import warehouse_load as load
from spendlens.plans import dashboard, warehouse


def test_build_round_trip(spark, small_dir):
    built = warehouse.warehouse_build(spark, small_dir)
    L = dashboard.ledger(spark, small_dir)
    want = L.select(F.col("day").alias("full_date"), upper_trim(F.col("vendor")).alias("vendor_name"),
                    F.col("unit").alias("mess_unit_name"), F.col("amount").cast("decimal(12,2)").alias("amount"))
    got = built.select("full_date", "vendor_name", "mess_unit_name", "amount")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert built.select("expense_id").distinct().count() == built.count()


def test_merge_is_idempotent(spark, small_dir):
    out = f"{work_dir(spark)}/merge-test-{uuid.uuid4().hex}"
    tables = {n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("fact_expense", "dim_date", "dim_vendor", "dim_mess_unit")}
    load.init_warehouse(spark, tables, out)
    sheets = dashboard.sheets(spark, small_dir)
    first_half = sheets.where(F.col("upload_id") % 2 == 0)
    load.merge_sheets(spark, first_half, out)
    load.merge_sheets(spark, sheets, out)
    load.merge_sheets(spark, sheets, out)
    facts = load.merged_facts(spark, out)
    n_given = tables["fact_expense"].count()
    n_ledger = dashboard.ledger(spark, small_dir).count()
    assert facts.count() == n_given + n_ledger
    assert facts.select("expense_id").distinct().count() == facts.count()
    for name, (id_col, name_col) in load.DIMENSIONS.items():
        dim = spark.read.parquet(f"{out}/{name}")
        assert dim.select(id_col).distinct().count() == dim.count()
        if name != "dim_date":
            new = dim.join(tables[name].select(id_col), id_col, "left_anti")
            assert new.select(upper_trim(F.col(name_col))).distinct().count() == new.count()
    # Every new fact points at an existing dimension row.
    new_facts = facts.where(F.col("upload_id").isNotNull())
    assert new_facts.where(F.col("full_date").isNull() | F.col("vendor_name").isNull() | F.col("mess_unit_name").isNull()).count() == 0


def small_warehouse(spark, out):
    """A made-up warehouse whose last dimension rows have no name."""
    tables = {
        "dim_date": spark.sql("SELECT 1L date_id, DATE'2025-08-01' full_date, 1 day, 8 month, 2025 year, 'Friday' day_name, false is_weekend"),
        "dim_vendor": spark.sql("SELECT * FROM VALUES (1L, 'MILK CO'), (2L, NULL) v(vendor_id, vendor_name)"),
        "dim_mess_unit": spark.sql("SELECT * FROM VALUES (1L, 'CAFE'), (2L, NULL) u(mess_unit_id, mess_unit_name)"),
        "fact_expense": spark.sql("SELECT 1L expense_id, 1L date_id, 2L vendor_id, 2L mess_unit_id, CAST(5 AS DECIMAL(12,2)) amount"),
    }
    load.init_warehouse(spark, tables, out)


def made_up_sheets(spark):
    return spark.sql("""
        SELECT upload_id, TIMESTAMP'2025-08-03 00:00:00' uploaded_at, date, amount, vendor, classes, '' bill_no, '' remarks FROM VALUES
        (7L, '2025-08-01', '10', 'Milk Co', 'CAFE'), (7L, '2025-08-02', '11', 'New Vendor', 'CDH-9'),
        (8L, '2025-08-02', '20000000000', 'Milk Co', 'CAFE'), (8L, '2025-08-02', '12', 'Milk Co', 'CAFE')
        s(upload_id, date, amount, vendor, classes)""")


def test_merge_keeps_ids_unique_and_accounts_for_every_line(spark):
    out = f"{work_dir(spark)}/merge-test-{uuid.uuid4().hex}"
    small_warehouse(spark, out)
    load.merge_sheets(spark, made_up_sheets(spark), out)
    rows = load.merged_facts(spark, out).collect()
    assert sorted((float(r["amount"]), r["vendor_name"], r["mess_unit_name"]) for r in rows if r["upload_id"]) == [
        (10.0, "MILK CO", "CAFE"), (11.0, "NEW VENDOR", "CDH-9"), (12.0, "MILK CO", "CAFE")]
    assert len(rows) == 4 and len({r["expense_id"] for r in rows}) == 4
    assert [r["amount"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["20000000000"]


def test_facts_of_one_run_are_read_by_many_tasks(spark):
    out = f"{work_dir(spark)}/merge-test-{uuid.uuid4().hex}"
    small_warehouse(spark, out)
    load.merge_sheets(spark, made_up_sheets(spark), out)
    plan = load.merged_facts(spark, out)._jdf.queryExecution().executedPlan().toString()
    joined = [line for line in plan.splitlines() if "Join" in line and "LeftSemi" in line]
    assert joined and all("BroadcastHashJoin" in line for line in joined)


def test_a_half_written_merge_is_completed_once(spark):
    out = f"{work_dir(spark)}/merge-test-{uuid.uuid4().hex}"
    small_warehouse(spark, out)
    # What a run that was stopped in mid-write leaves behind: some facts, and no record of the run.
    spark.sql("SELECT 99L expense_id, 1L date_id, 1L vendor_id, 1L mess_unit_id, CAST(10 AS DECIMAL(12,2)) amount, 7L upload_id").write.parquet(
        f"{out}/fact_expense/run=run-stopped")
    for _ in range(2):
        load.merge_sheets(spark, made_up_sheets(spark), out)
        rows = load.merged_facts(spark, out).where("upload_id IS NOT NULL").collect()
        assert sorted(float(r["amount"]) for r in rows) == [10.0, 11.0, 12.0]
