"""Reading the project's tables.

A *data folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy: filters and column selections made later reach the Parquet
scan, so each job reads only the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_SHEETS = "ledger_csv"
DIM_DATE = "dim_date"
DIM_VENDOR = "dim_vendor"
DIM_UNIT = "dim_mess_unit"
FACT = "fact_expense"
VENDOR_ALIASES = "vendor_aliases"
CALENDAR_PERIODS = "calendar_periods"
CSV_FILES = "csv_files"

SCAN_TASKS_CONF = "spendlens.scan.tasks"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four star-schema tables by name."""
    return {n: read_table(spark, data_dir, n) for n in (FACT, DIM_DATE, DIM_VENDOR, DIM_UNIT)}


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 64,
    properties: dict | None = None,
) -> DataFrame:
    """Read a warehouse table over JDBC.

    With ``partition_column`` (for instance ``expense_id``) and its bounds the
    read is split into ``partitions`` parallel range queries instead of one.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    return reader.load()


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan over as many tasks as ``spendlens.scan.tasks`` asks for, if it is set.

    Set it where the sheets lie in few Parquet row groups, which only as many
    tasks can read.
    """
    tasks = df.sparkSession.conf.get(SCAN_TASKS_CONF, None)
    return df.repartition(int(tasks)) if tasks else df
