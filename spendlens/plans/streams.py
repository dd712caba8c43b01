"""Stream jobs over the uploaded sheets of a data folder.

Streams read sheets from a landing folder.  These jobs fill one from ``ledger_csv``
in several goes, in the order of upload, whole sheets to a file.  The streams stop
after each go and resume from their checkpoints.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import run_dir
from spendlens.sources.tables import LEDGER_SHEETS, read_table
from spendlens.streaming import ingest


#: Enough files for every core of a cluster to clean one; a batch of few files leaves the others idle.
FILES_PER_BATCH = 200


def arrivals(spark: SparkSession, data_dir: str, landing_dir: str) -> Iterator[None]:
    """Land the earlier half of the sheets, then the later one, in as many files as their size asks for; yields after each."""
    sheets = read_table(spark, data_dir, LEDGER_SHEETS)
    middle = sheets.agg(F.percentile_approx(F.unix_micros("uploaded_at"), 0.5)).first()[0] or 0
    early = F.unix_micros("uploaded_at") <= middle
    for half in (early, ~early):
        sheets.where(half).repartition("upload_id").write.mode("append").parquet(landing_dir)
        yield


def ledger_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger as cleaned sheet by sheet."""
    root = run_dir(spark, "ledger_stream")
    for _ in arrivals(spark, data_dir, f"{root}/landing"):
        ingest.run(ingest.start_ledger_ingest(
            spark, f"{root}/landing", f"{root}/ledger", f"{root}/quarantine", f"{root}/checkpoints", sheets_per_batch=FILES_PER_BATCH
        ))
    return ingest.read_ledger(spark, f"{root}/ledger").select(
        "day", "month", "month_label", "vendor", "vendor_clean", "unit", "amount",
        "upload_id", "uploaded_at", "bill_no", "remarks",
    )


def stream_daily_unit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend per unit, kept up to date as sheets arrive."""
    root = run_dir(spark, "daily_unit_stream")
    for _ in arrivals(spark, data_dir, f"{root}/landing"):
        ingest.run(ingest.start_daily_unit_totals(
            spark, f"{root}/landing", f"{root}/totals", f"{root}/checkpoints", sheets_per_batch=FILES_PER_BATCH
        ))
    return ingest.current_totals(spark, f"{root}/totals")


REPEAT_COLUMNS = ("upload_id", "uploaded_at", "day", "vendor", "vendor_clean", "unit", "amount", "bill_no")


def stream_ledger_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger without lines that another sheet sent within 30 days before; ``repeats`` beside it holds those."""
    root = run_dir(spark, "ledger_once_stream")
    for _ in arrivals(spark, data_dir, f"{root}/landing"):
        ingest.run(ingest.start_ledger_without_repeats(spark, f"{root}/landing", root, f"{root}/checkpoints"))
    return ingest.read_ledger(spark, f"{root}/ledger").select(*REPEAT_COLUMNS)
