"""Reports on late sheets, unit spend, suppliers and one month, on rows worked out by hand."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from spendlens.operators import risk, spend
from spendlens.operators import warehouse as wh
from spendlens.plans import dashboard, warehouse

D = datetime.date


def ledger(spark):
    # Made-up payments.
    rows = [
        (D(2025, 8, 1), "A", "Milk", "30.00", "2025-08-15 23:00:00"), (D(2025, 8, 1), "A", "Rice", "30.00", "2025-08-16 01:00:00"),
        (D(2025, 8, 1), "A", "Rice", "30.00", "2025-08-01 01:00:00"), (D(2025, 9, 2), "A", "Milk", "10.00", "2025-09-01 00:00:00"),
        (D(2025, 8, 2), "B", "Oil", "5.00", "2025-08-02 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "day date, unit string, vendor_clean string, amount string, uploaded_at string")
    return df.select("day", F.trunc("day", "month").alias("month"), "unit", "vendor_clean",
                     F.col("amount").cast("decimal(18,2)").alias("amount"), F.col("uploaded_at").cast("timestamp").alias("uploaded_at"))


def test_reports_by_hand(spark):
    L = ledger(spark)
    assert {tuple(r) for r in spend.late_lines(L, 14).collect()} == {
        (D(2025, 8, 1), "A", 3, 1, Decimal("30.00"), 15), (D(2025, 9, 1), "A", 1, 0, Decimal("0.00"), -1),
        (D(2025, 8, 1), "B", 1, 0, Decimal("0.00"), 0)}
    assert {tuple(r) for r in spend.unit_month_matrix(L).collect()} == {
        ("A", D(2025, 8, 1), Decimal("90.00")), ("A", D(2025, 9, 1), Decimal("10.00")),
        ("B", D(2025, 8, 1), Decimal("5.00")), ("B", D(2025, 9, 1), Decimal("0.00"))}
    assert {tuple(r) for r in spend.supplier_dependency(L).collect()} == {
        ("A", 2, Decimal("100.00"), "Rice", 0.6, 0.52), ("B", 1, Decimal("5.00"), "Oil", 1.0, 1.0)}
    high = spark.createDataFrame([(D(2025, 8, 1),)], "day date")
    assert [tuple(r) for r in risk.risk_day_drivers(risk.vendor_days(L), high).orderBy("rank").collect()] == [
        (D(2025, 8, 1), 1, "Rice", Decimal("60.00"), 2, 60 / 90), (D(2025, 8, 1), 2, "Milk", Decimal("30.00"), 1, 30 / 90)]


def test_month_report_is_part_of_the_full_reports(spark, odd_dir):
    rows = warehouse.month_report(spark, odd_dir).collect()
    days = warehouse.monthly_wastage_report(spark, odd_dir).where("month = DATE'2025-10-01'").collect()
    assert {(r["item"], r["expense"]) for r in rows if r["section"] == "day"} == {
        (str(r["full_date"]), float(r["total_expense"])) for r in days}
    assert [r["item"] for r in rows if r["section"] == "month"] == ["2025-10"]


def test_a_unit_seen_only_without_a_date_keeps_its_group(spark):
    rows = spark.sql("SELECT CAST(NULL AS DATE) full_date, 'CAFE' mess_unit_name")
    assert [tuple(r) for r in wh.unit_group_mapping(rows).collect()] == [("CAFE", "CAFE")]


def test_column_types(spark, small_dir):
    types = {
        dashboard.monthly_wastage_summary: ("total", "decimal(28,2)"), dashboard.spend_by_period: ("total", "decimal(28,2)"),
        dashboard.late_lines: ("max_delay", "int"), dashboard.unit_supplier_dependency: ("vendors", "bigint"),
        dashboard.risk_day_drivers: ("rank", "int"),
    }
    for job, (name, kind) in types.items():
        assert dict(job(spark, small_dir).dtypes)[name] == kind
