"""Jobs over the star-schema warehouse (and loads into it).

Each job takes a Spark session and a data folder of ``<table>.parquet``
datasets.  Jobs that write tables put them in a new run folder under the
session's shared work folder (``spark.checkpoint.dir``) and return what they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import materialize, run_dir
from spendlens.functions.text import canonical_vendor
from spendlens.operators import warehouse as wh
from spendlens.operators import warehouse_load as load
from spendlens.operators.aliases import alias_candidates
from spendlens.operators.ledger import in_month
from spendlens.plans.dashboard import ledger, sheets
from spendlens.sources.sinks import write_table
from spendlens.sources.tables import (
    DIM_DATE, DIM_UNIT, DIM_VENDOR, FACT, VENDOR_ALIASES, read_table, read_warehouse,
)


def _tables(spark, data_dir):
    t = read_warehouse(spark, data_dir)
    return t[FACT], t[DIM_DATE], t[DIM_VENDOR], t[DIM_UNIT]


def star_join_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.star_join_ledger(*_tables(spark, data_dir))


def warehouse_ledger_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.extract_ledger(star_join_ledger(spark, data_dir))


def warehouse_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, dates, _, _ = _tables(spark, data_dir)
    return wh.daily_expense(fact, dates)


def _named_rows(spark, data_dir):
    return wh.named_unit_rows(star_join_ledger(spark, data_dir))


def monthly_wastage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.monthly_wastage_report(_named_rows(spark, data_dir))


def group_mean_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.group_mean_payment(_named_rows(spark, data_dir))


def group_wastage(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _named_rows(spark, data_dir)
    return wh.group_wastage(wh.group_mean_payment(rows), wh.monthly_wastage_report(rows))


def unit_group_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.unit_group_mapping(star_join_ledger(spark, data_dir))


def unit_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.unit_name_map(read_table(spark, data_dir, DIM_UNIT))


def vendor_canonical_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.vendor_canonical_map(
        read_table(spark, data_dir, DIM_VENDOR), read_table(spark, data_dir, VENDOR_ALIASES)
    )


def integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.check_integrity(*_tables(spark, data_dir))


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema from the cleaned sheets; return facts joined to dimensions."""
    out = run_dir(spark, "warehouse_build")
    t = load.build_star_schema(spark, ledger(spark, data_dir), out)
    joined = wh.star_join(t["fact_expense"], t["dim_date"], t["dim_vendor"], t["dim_mess_unit"])
    return joined.select(
        "expense_id", "date_id", "vendor_id", "mess_unit_id",
        "full_date", "vendor_name", "mess_unit_name", "amount",
    )


def warehouse_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every uploaded sheet into a copy of the given warehouse."""
    out = run_dir(spark, "warehouse_merge")
    fact, dates, vendors, units = _tables(spark, data_dir)
    load.init_warehouse(
        spark, {"fact_expense": fact, "dim_date": dates, "dim_vendor": vendors, "dim_mess_unit": units}, out
    )
    load.merge_sheets(spark, sheets(spark, data_dir), out)
    return load.merged_facts(spark, out)


def month_report(spark: SparkSession, data_dir: str, year: int = 2025, month: int = 10) -> DataFrame:
    """One month's daily totals, unit groups and mean, as a single list."""
    def chosen(df: DataFrame) -> DataFrame:
        return in_month(df, year, month, "month")

    days = chosen(monthly_wastage_report(spark, data_dir))
    groups = chosen(group_wastage(spark, data_dir))
    kg, flag = F.col("estimated_wastage_kg"), F.lit(None).cast("boolean")
    mean = days.groupBy("month").agg(F.first("month_avg").alias("month_avg"))

    def section(df: DataFrame, name: str, item, expense: str, high, wastage) -> DataFrame:
        return df.select(F.lit(name).alias("section"), item.alias("item"), F.col(expense).cast("double").alias("expense"),
                         high.alias("high_wastage"), wastage.cast("double").alias("estimated_wastage_kg"))

    return (
        section(days, "day", F.date_format("full_date", "yyyy-MM-dd"), "total_expense", F.col("high_wastage"), kg)
        .unionByName(section(groups, "group", F.col("unit_group"), "mean_payment", flag, kg))
        .unionByName(section(mean, "month", F.date_format("month", "yyyy-MM"), "month_avg", flag, F.lit(None)))
    )


def warehouse_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge vendor and unit rows that spell one name; return the repointed payments.

    Stores ``dim_vendor``, ``dim_mess_unit``, ``fact_expense`` and
    ``replaced_ids`` in a new run folder; the given warehouse stays as it is.
    """
    out = run_dir(spark, "warehouse_consolidate")
    fact, _, vendors, units = _tables(spark, data_dir)
    replaced = {
        "vendor_id": wh.replaced_ids(vendor_canonical_map(spark, data_dir), "vendor_id", canonical_vendor("canonical")),
        "mess_unit_id": wh.replaced_ids(unit_name_map(spark, data_dir), "mess_unit_id", F.col("unit")),
    }
    columns = fact.columns
    for (column, ids), (name, dim) in zip(replaced.items(), ((DIM_VENDOR, vendors), (DIM_UNIT, units))):
        ids = replaced[column] = materialize(ids, "replaced-ids")
        write_table(dim.join(ids.select(F.col("id").alias(column)), column, "left_anti"), f"{out}/{name}")
        fact = wh.repoint(fact, ids, column)
    listed = [ids.select(F.lit(column).alias("column"), "id", "kept_id") for column, ids in replaced.items()]
    write_table(listed[0].unionByName(listed[1]), f"{out}/replaced_ids")
    write_table(fact.select(*columns), f"{out}/{FACT}")
    return spark.read.parquet(f"{out}/{FACT}")


def vendor_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger spellings that may stand for a warehouse vendor, for a person to confirm as aliases."""
    return alias_candidates(
        ledger(spark, data_dir), read_table(spark, data_dir, DIM_VENDOR), read_table(spark, data_dir, VENDOR_ALIASES)
    )
