"""Continuous ingestion of uploaded payment sheets with Structured Streaming.

Sheets land in a folder as files, one file per sheet (any number of lines).
The file source picks them up in arrival (modification-time) order, so each
sheet enters the stream whole.  Lines are cleaned with exactly the batch
expressions of :mod:`spendlens.operators.ledger`; no line is dropped for
being late, because nothing here uses a watermark.

* :func:`start_ledger_ingest` appends cleaned lines to a ledger table and
  rejected lines to a quarantine table.  Both use Spark's file sink, whose
  metadata log makes each micro-batch land exactly once, and progress lives
  in the checkpoint folder, so a stopped query resumes where it left off.
* :func:`start_daily_unit_totals` keeps a running total per (day, unit) as
  streaming state and upserts each micro-batch's changed totals into a
  table of versioned batch folders; a retried batch rewrites its own folder,
  so reruns never double count.  The state holds one row per (day, unit),
  bounded by the calendar and the number of units, not by the data volume.
* :func:`start_ledger_without_repeats` keeps lines that another sheet sent
  shortly before out of the ledger and writes them to a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.operators.ledger import clean_ledger, rejected_lines
from spendlens.operators.resent import first_arrivals

SHEET_SCHEMA = (
    "upload_id bigint, uploaded_at timestamp, date string, amount string, "
    "vendor string, classes string, bill_no string, remarks string"
)

#: Every so many batches the totals are written whole, so reads never go back further.
BATCHES_PER_SNAPSHOT = 20


def sheet_stream(spark: SparkSession, landing_dir: str, sheets_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    """Sheets as a stream, oldest file first, ``sheets_per_batch`` files per micro-batch."""
    return (
        spark.readStream.format(fmt)
        .schema(SHEET_SCHEMA)
        .option("maxFilesPerTrigger", sheets_per_batch)
        .option("latestFirst", False)
        .load(landing_dir)
    )


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_ledger_ingest(
    spark: SparkSession,
    landing_dir: str,
    ledger_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    sheets_per_batch: int = 1,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the cleaning stream; returns the ledger and quarantine queries."""
    raw = sheet_stream(spark, landing_dir, sheets_per_batch)
    ledger = clean_ledger(raw)
    rejects = rejected_lines(raw).drop("remarks")
    q1 = _trigger(
        ledger.writeStream.format("parquet").outputMode("append")
        .option("path", ledger_dir).option("checkpointLocation", f"{checkpoint_dir}/ledger"),
        available_now,
    ).start()
    q2 = _trigger(
        rejects.writeStream.format("parquet").outputMode("append")
        .option("path", quarantine_dir).option("checkpointLocation", f"{checkpoint_dir}/quarantine"),
        available_now,
    ).start()
    return [q1, q2]


def _upsert_batch(totals_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % BATCHES_PER_SNAPSHOT == 0:
            earlier = _versions(batch.sparkSession, totals_dir, batch_id)
            batch = _latest(earlier.unionByName(batch.withColumn("batch_id", F.lit(batch_id))))
        batch.write.mode("overwrite").parquet(f"{totals_dir}/batch_id={batch_id}")

    return write


def _versions(spark: SparkSession, totals_dir: str, before: int) -> DataFrame:
    """The batches below ``before``, from the last full snapshot on."""
    snapshot = (before - 1) // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT
    return spark.read.parquet(totals_dir).where(F.col("batch_id").between(snapshot, before - 1))


def _latest(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("day", "unit").agg(
        F.max_by(F.struct("total", "payments"), F.col("batch_id")).alias("v")
    )
    return latest.select("day", "unit", F.col("v.total").alias("total"), F.col("v.payments").alias("payments"))


def start_daily_unit_totals(
    spark: SparkSession,
    landing_dir: str,
    totals_dir: str,
    checkpoint_dir: str,
    sheets_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running (day, unit) totals stream."""
    ledger = clean_ledger(sheet_stream(spark, landing_dir, sheets_per_batch))
    totals = ledger.groupBy("day", "unit").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("payments")
    )
    return _trigger(
        totals.writeStream.outputMode("update")
        .foreachBatch(_upsert_batch(totals_dir))
        .option("checkpointLocation", f"{checkpoint_dir}/totals"),
        available_now,
    ).start()


def _split_repeats(out_dir: str, days: int):
    """Write each batch's lines to ``ledger`` or ``repeats``, by what arrived before them.

    Both tables are partitioned by batch and day of arrival.  They are the only memory:
    a batch reads back the lines that arrived within ``days`` before it, so older ones
    are forgotten.  A retried batch ignores and replaces what it wrote before.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = clean_ledger(batch).withColumn("arrived", F.to_date("uploaded_at")).persist()
        earliest = F.date_sub(F.lit(lines.agg(F.min("arrived")).first()[0]).cast("date"), days)
        earlier = [
            spark.read.schema(f"{_schema_of(lines)}, batch_id int").parquet(f"{out_dir}/{table}")
            .where((F.col("batch_id") < batch_id) & (F.col("arrived") >= earliest)).drop("batch_id")
            for table in ("ledger", "repeats") if batch_id
        ]
        kept, repeats = first_arrivals(lines, earlier, days)
        for table, rows in (("ledger", kept), ("repeats", repeats)):
            rows.write.mode("overwrite").partitionBy("arrived").parquet(f"{out_dir}/{table}/batch_id={batch_id}")
        lines.unpersist()

    return write


def _schema_of(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def start_ledger_without_repeats(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, days: int = 30,
    sheets_per_batch: int = 1000, available_now: bool = True,
) -> StreamingQuery:
    """Start the ledger stream that counts a line sent again within ``days`` once.

    A line is a repeat if another sheet, uploaded before it and at most ``days`` times 24
    hours earlier, held an equal line.  Sheets must land in the order of their upload;
    within a batch they may lie in any order.  No line is dropped for its payment date.
    """
    return _trigger(
        sheet_stream(spark, landing_dir, sheets_per_batch).writeStream
        .foreachBatch(_split_repeats(out_dir, days)).option("checkpointLocation", f"{checkpoint_dir}/without-repeats"),
        available_now,
    ).start()


def current_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The latest total of every (day, unit): the row of the newest batch holding it."""
    newest = spark.read.parquet(totals_dir).agg(F.max("batch_id")).first()[0]
    return _latest(_versions(spark, totals_dir, (newest or 0) + 1))


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return spark.read.parquet(ledger_dir)


def run(queries) -> None:
    """Wait for ``availableNow`` queries to drain their input."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
