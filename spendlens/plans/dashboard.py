"""Jobs over the uploaded payment sheets.

Each job takes a Spark session and a data folder (one ``<table>.parquet``
per table), reads the sheets, cleans them into the canonical ledger and
returns one result table.  Plans stay lazy: nothing runs until the caller
acts on the returned DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import materialize, run_dir
from spendlens.operators import ledger as ledger_ops
from spendlens.operators import resent, risk, spend
from spendlens.sources import csv_files
from spendlens.sources.sinks import write_table
from spendlens.sources.tables import CALENDAR_PERIODS, CSV_FILES, LEDGER_SHEETS, read_table, spread

LEDGER_COLUMNS = (
    "day", "month", "month_label", "vendor", "vendor_clean", "unit", "amount",
    "upload_id", "uploaded_at", "bill_no", "remarks",
)

def sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, LEDGER_SHEETS))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical ledger L cleaned from every uploaded sheet line."""
    return ledger_ops.clean_ledger(sheets(spark, data_dir))


def cleaned_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every sheet line and store the ledger as a table, partitioned by month.

    The table is written to a new run folder under the shared work folder;
    the stored table is returned, so later reads prune by month.
    """
    out = f"{run_dir(spark, 'ledger')}/ledger"
    # Files follow the size of a month, however many tasks read the sheets.
    rows = ledger(spark, data_dir).select(*LEDGER_COLUMNS).hint("rebalance", "month")
    write_table(rows, out, partition_by=("month",))
    return spark.read.parquet(out).select(*LEDGER_COLUMNS)


REJECT_COLUMNS = ("upload_id", "uploaded_at", "date", "amount", "vendor", "classes", "bill_no", "reason")


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines cleaning drops, with their reason, to a quarantine table."""
    out = f"{run_dir(spark, 'quarantine')}/quarantine"
    write_table(ledger_ops.rejected_lines(sheets(spark, data_dir)).select(*REJECT_COLUMNS), out)
    return spark.read.parquet(out).select(*REJECT_COLUMNS)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.ingest_summary(ledger(spark, data_dir))


def vendor_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw vendor spelling with its cleaned name and number of payments."""
    return (
        ledger(spark, data_dir)
        .groupBy("vendor", "vendor_clean")
        .agg(F.count(F.lit(1)).alias("payments"))
        .orderBy("vendor")
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.daily_totals(ledger(spark, data_dir))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.monthly_totals(ledger(spark, data_dir))


def spend_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.overview(ledger(spark, data_dir))


def unit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.unit_share(ledger(spark, data_dir))


def top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.top_vendors(ledger(spark, data_dir), k=10)


def average_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.average_daily_spend(daily_totals(spark, data_dir))


def moving_average_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.moving_average(daily_totals(spark, data_dir), days=7)


def inr_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    from spendlens.functions.formatting import inr_label

    m = monthly_totals(spark, data_dir)
    return m.select("month", "month_label", "total", inr_label(F.col("total")).alias("total_label"))


def wastage_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.wastage_index(daily_totals(spark, data_dir))


def high_risk_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.high_risk_days(wastage_index(spark, data_dir))


def top_risk_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.top_risk_days(wastage_index(spark, data_dir), k=20)


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_report(top_risk_days(spark, data_dir))


def unit_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.unit_risk_profile(ledger(spark, data_dir))


def wastage_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.wastage_calendar(wastage_index(spark, data_dir))


def monthly_wastage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.monthly_wastage_summary(wastage_index(spark, data_dir))


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.zscore_outliers(ledger(spark, data_dir), sigma=3.0)


def spend_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    periods = read_table(spark, data_dir, CALENDAR_PERIODS)
    return risk.spend_by_period(daily_totals(spark, data_dir), periods)


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical payment lines repeated within a sheet or across re-sent sheets."""
    return spend.duplicate_payments(ledger(spark, data_dir)).orderBy(
        F.col("copies").desc(), "day", "vendor", "unit", "amount"
    )


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which units hand in sheets more than two weeks late, by month of payment."""
    return spend.late_lines(ledger(spark, data_dir), days=14)


def unit_month_spend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full unit-by-month grid of spend behind the heat map."""
    return spend.unit_month_matrix(ledger(spark, data_dir))


def unit_supplier_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each unit depends on few vendors."""
    return spend.supplier_dependency(ledger(spark, data_dir))


def risk_day_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three vendors behind each high-risk day."""
    paid = materialize(risk.vendor_days(ledger(spark, data_dir)), "vendor-days")
    high = risk.high_risk_days(risk.wastage_index(spend.daily_totals(paid, "total")))
    return risk.risk_day_drivers(paid, high)


def resent_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets that were sent again whole; also stores the ledger that counts each sheet once."""
    stored = cleaned_ledger(spark, data_dir)
    again = materialize(resent.resent_sheets(read_table(spark, data_dir, LEDGER_SHEETS)), "resent-sheets")
    write_table(stored.join(again, "upload_id", "left_anti").select(*LEDGER_COLUMNS), f"{run_dir(spark, 'ledger')}/ledger_once")
    return resent.with_totals(again, stored)


FILE_LEDGER_COLUMNS = ("file_id", "uploaded_at", "day", "month", "month_label", "vendor", "vendor_clean", "unit", "amount")


def csv_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean uploaded CSV files into one stored ledger.

    Beside it go ``quarantine``, the lines left out with their reason, and
    ``refused_files``, the files that could not be read.
    """
    out = run_dir(spark, "csv-files")
    parsed = materialize(csv_files.parse_files(read_table(spark, data_dir, CSV_FILES)), "csv-files")
    lines = csv_files.sheet_lines(parsed)
    write_table(parsed.where("status != 'ok'").drop("lines"), f"{out}/refused_files")
    write_table(ledger_ops.rejected_lines(lines), f"{out}/quarantine")
    write_table(ledger_ops.clean_ledger(lines).select(*FILE_LEDGER_COLUMNS), f"{out}/ledger")
    return spark.read.parquet(f"{out}/ledger")


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each uploaded CSV file."""
    parsed = materialize(csv_files.parse_files(read_table(spark, data_dir, CSV_FILES)), "csv-files")
    return csv_files.file_report(parsed, ledger_ops.clean_ledger(csv_files.sheet_lines(parsed)))
