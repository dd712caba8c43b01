"""Loading the cleaned ledger into the star schema.

Surrogate keys are assigned without a global sort: new dimension rows are
numbered with :func:`spendlens.operators.ranking.with_positions` on top of the
current maximum id, and the dimension tables are written before the facts
are keyed against them, so every id is fixed on storage before it is used.

The incremental merge is safe to rerun: a run's facts count only once the run
is recorded as finished, and dimension rows left behind by an interrupted run
are reused rather than added again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import materialize
from spendlens.functions.text import upper_trim
from spendlens.operators.ledger import clean_ledger, rejected_lines
from spendlens.operators.ranking import with_positions

DIMENSIONS = {
    "dim_date": ("date_id", "full_date"),
    "dim_vendor": ("vendor_id", "vendor_name"),
    "dim_mess_unit": ("mess_unit_id", "mess_unit_name"),
}
FACT_AMOUNT = "decimal(12,2)"
#: The run that holds a warehouse's facts from before its first merge.
GIVEN = "given"


def _date_attributes(day) -> list:
    return [
        F.dayofmonth(day).alias("day"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
        F.date_format(day, "EEEE").alias("day_name"),
        (F.weekday(day) >= 5).alias("is_weekend"),
    ]


def _ledger_keys(ledger: DataFrame) -> DataFrame:
    """The ledger with the three natural keys as the warehouse stores them."""
    return ledger.select(
        "*",
        F.col("day").alias("__date_key"),
        upper_trim(F.col("vendor")).alias("__vendor_key"),
        F.col("unit").alias("__unit_key"),
    )


def _new_dimension_rows(existing: DataFrame | None, wanted: DataFrame, id_col: str, key: str) -> DataFrame:
    """Keys of ``wanted`` not yet in ``existing``, numbered after its largest id."""
    if existing is not None:
        taken = existing.where(F.col("__match").isNotNull()).select(F.col("__match").alias(key))
        wanted = wanted.join(taken, key, "left_anti")
        start = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    else:
        start = 0
    ranked = with_positions(wanted, key, position="__pos")
    return ranked.select((F.col("__pos") + F.lit(start)).cast("bigint").alias(id_col), key)


def build_star_schema(spark: SparkSession, ledger: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write dim_date, dim_vendor, dim_mess_unit and fact_expense under ``out_dir``.

    fact_expense is partitioned by month.  Ledger rows whose amount does not
    fit DECIMAL(12,2) are written to ``quarantine`` instead of the facts.
    """
    keyed = materialize(_ledger_keys(ledger.select("day", "month", "vendor", "unit", "amount", "upload_id")), "ledger")
    days = keyed.select(F.col("__date_key").alias("full_date")).distinct()
    dim_date = _new_dimension_rows(None, days, "date_id", "full_date")
    dim_date = dim_date.select("date_id", "full_date", *_date_attributes(F.col("full_date")))
    dim_date.write.mode("overwrite").parquet(f"{out_dir}/dim_date")
    vendors = keyed.select(F.col("__vendor_key").alias("vendor_name")).distinct()
    _new_dimension_rows(None, vendors, "vendor_id", "vendor_name").write.mode("overwrite").parquet(
        f"{out_dir}/dim_vendor"
    )
    units = keyed.select(F.col("__unit_key").alias("mess_unit_name")).distinct()
    _new_dimension_rows(None, units, "mess_unit_id", "mess_unit_name").write.mode("overwrite").parquet(
        f"{out_dir}/dim_mess_unit"
    )
    dims = {n: spark.read.parquet(f"{out_dir}/{n}") for n in DIMENSIONS}
    fitted = keyed.withColumn("__amount12", F.col("amount").try_cast(FACT_AMOUNT))
    fitted.where(F.col("__amount12").isNull()).drop("__amount12", "__date_key", "__vendor_key", "__unit_key").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    facts = (
        fitted.where(F.col("__amount12").isNotNull())
        .join(dims["dim_date"].select("date_id", F.col("full_date").alias("__date_key")), "__date_key")
        .join(dims["dim_vendor"].select("vendor_id", F.col("vendor_name").alias("__vendor_key")), "__vendor_key")
        .join(dims["dim_mess_unit"].select("mess_unit_id", F.col("mess_unit_name").alias("__unit_key")), "__unit_key")
        .select(
            (F.monotonically_increasing_id() + 1).alias("expense_id"),
            "date_id", "vendor_id", "mess_unit_id",
            F.col("__amount12").alias("amount"),
            F.trunc("__date_key", "month").alias("month"),
        )
    )
    # Files follow the size of a month, however many tasks read the ledger.
    facts = facts.hint("rebalance", "month")
    facts.write.mode("overwrite").partitionBy("month").parquet(f"{out_dir}/fact_expense")
    dims["fact_expense"] = spark.read.parquet(f"{out_dir}/fact_expense").drop("month")
    return dims


def init_warehouse(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> None:
    """Copy an existing warehouse into ``out_dir`` so that it can be merged into."""
    for name in DIMENSIONS:
        tables[name].write.mode("overwrite").parquet(f"{out_dir}/{name}")
    tables["fact_expense"].withColumn("upload_id", F.lit(None).cast("bigint")).write.mode("overwrite").parquet(
        f"{out_dir}/fact_expense/run={GIVEN}"
    )


def _finished_runs(spark: SparkSession, wh_dir: str) -> DataFrame:
    """The runs whose facts count: the given ones and those that were recorded as finished.

    They are a few rows, meant to be broadcast: shuffled by run, all facts of a run
    would meet in one task.
    """
    given = F.broadcast(spark.createDataFrame([(GIVEN,)], "run string"))
    try:
        return F.broadcast(given.unionByName(spark.read.schema("run string").parquet(f"{wh_dir}/finished_runs")).distinct())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return given  # nothing has been merged yet


def merge_sheets(spark: SparkSession, sheets: DataFrame, wh_dir: str) -> DataFrame:
    """Merge every not-yet-merged sheet into the warehouse at ``wh_dir``.

    Dimension rows are reused when their (trimmed, upper-cased) name or date
    matches, the lowest id winning; otherwise new rows are appended.  New
    facts carry their ``upload_id``.  Lines that cleaning rejects, or whose
    amount the fact table cannot hold, go to ``quarantine``.  Returns the
    upload ids merged by this run.

    A run writes its facts and its list of sheets to folders of its own and is
    recorded in ``finished_runs`` last, in one file.  A run that stops before
    that leaves nothing that counts, and the next one merges its sheets whole.
    """
    run = f"run-{uuid.uuid4().hex}"
    merged_path = f"{wh_dir}/merged_uploads"
    finished = _finished_runs(spark, wh_dir)
    try:
        merged = spark.read.parquet(merged_path).join(finished, "run", "left_semi").select("upload_id")
        pending = sheets.join(merged, "upload_id", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        pending = sheets  # nothing has been merged yet
    pending = materialize(pending, "pending-sheets")
    # Keyed by sheet and overwritten per sheet, so a rerun cannot double it.
    rejected_lines(pending, FACT_AMOUNT).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "upload_id"
    ).parquet(f"{wh_dir}/quarantine")
    keyed = materialize(_ledger_keys(clean_ledger(pending, FACT_AMOUNT)), "pending-ledger")
    keys = {"dim_date": "__date_key", "dim_vendor": "__vendor_key", "dim_mess_unit": "__unit_key"}
    lookups = {}
    for name, (id_col, name_col) in DIMENSIONS.items():
        match = F.col(name_col) if name == "dim_date" else upper_trim(F.col(name_col))
        existing = spark.read.parquet(f"{wh_dir}/{name}").select(id_col, match.alias("__match"))
        wanted = keyed.select(F.col(keys[name]).alias(name_col)).distinct()
        new_rows = _new_dimension_rows(existing, wanted, id_col, name_col)
        if name == "dim_date":
            new_rows = new_rows.select(id_col, name_col, *_date_attributes(F.col(name_col)))
        new_rows.write.mode("append").parquet(f"{wh_dir}/{name}")
        stored = spark.read.parquet(f"{wh_dir}/{name}")
        lookups[name] = (
            stored.where(match.isNotNull())
            .groupBy(match.alias(keys[name]))
            .agg(F.min(id_col).alias(id_col))
        )
    facts_path = f"{wh_dir}/fact_expense"
    start = spark.read.parquet(facts_path).agg(F.coalesce(F.max("expense_id"), F.lit(0))).first()[0]
    keyed.join(lookups["dim_date"], "__date_key").join(lookups["dim_vendor"], "__vendor_key").join(
        lookups["dim_mess_unit"], "__unit_key"
    ).select(
        (F.monotonically_increasing_id() + F.lit(start + 1)).alias("expense_id"),
        "date_id", "vendor_id", "mess_unit_id", "amount", "upload_id",
    ).write.parquet(f"{facts_path}/run={run}")
    pending.select("upload_id").distinct().write.parquet(f"{merged_path}/run={run}")
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{wh_dir}/finished_runs")
    return spark.read.parquet(f"{merged_path}/run={run}")


def merged_facts(spark: SparkSession, wh_dir: str) -> DataFrame:
    """Every fact, left-joined to its dimensions (null names for unknown keys)."""
    fact = spark.read.parquet(f"{wh_dir}/fact_expense").join(_finished_runs(spark, wh_dir), "run", "left_semi")
    dims = {n: spark.read.parquet(f"{wh_dir}/{n}") for n in DIMENSIONS}
    out = (
        fact.join(dims["dim_date"].select("date_id", "full_date"), "date_id", "left")
        .join(dims["dim_vendor"].select("vendor_id", "vendor_name"), "vendor_id", "left")
        .join(dims["dim_mess_unit"].select("mess_unit_id", "mess_unit_name"), "mess_unit_id", "left")
    )
    return out.select(
        "expense_id", "upload_id", "date_id", "vendor_id", "mess_unit_id",
        "full_date", "vendor_name", "mess_unit_name", "amount",
    )


__all__ = ["build_star_schema", "init_warehouse", "merge_sheets", "merged_facts"]
