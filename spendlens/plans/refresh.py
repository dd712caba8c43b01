"""Rebuild every table behind the dashboard after an upload."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import materialize, run_dir
from spendlens.operators import baskets as bk
from spendlens.operators import benford, communities, itemsets, network, risk, spend, stats
from spendlens.plans.dashboard import ledger
from spendlens.plans.mining import strong_rules_of
from spendlens.sources.sinks import write_table

#: Columns that hold a table's share of all spend.
SPEND_COLUMNS = ("total_spend", "total", "weight")
#: Columns of the ledger that the tables are made from.
COLUMNS = ("day", "vendor", "vendor_clean", "unit", "amount")
TABLES_AT_ONCE = 3


def dashboard_tables(rows: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """What makes each of the dashboard's tables, by name, all from one stored ledger.

    Tables by day, month or unit are summed from the baskets, which have one row per day and unit.
    """
    baskets = materialize(bk.baskets(rows, ("day", "unit"), "vendor_clean", "amount"), "baskets")
    cells = baskets.drop("items")
    index = risk.wastage_index(_as_money(spend.daily_totals(cells)))
    edges = materialize(network.network_edges(rows), "edges")
    digits = benford.benford_table(rows, mode="integer", expected="rounded")
    return {
        # First, as it takes longest.
        "greedy_communities": lambda: communities.detect(edges, "greedy"),
        "spend_overview": lambda: spend.overview(rows),
        "monthly_totals": lambda: _as_money(spend.monthly_totals(cells)),
        "unit_share": lambda: _as_money(spend.unit_share(cells)),
        "top_vendors": lambda: spend.top_vendors(rows, k=10),
        "wastage_index": lambda: index,
        "unit_risk_profile": lambda: risk.unit_risk_profile(cells),
        "risk_report": lambda: risk.risk_report(risk.top_risk_days(index, k=20)),
        "network_edges": lambda: edges,
        "item_frequency": lambda: bk.item_frequency(baskets, k=10),
        "rule_report": lambda: itemsets.rule_report(strong_rules_of(baskets)),
        "benford_report": lambda: benford.benford_report(digits.drop("n")),
        "benford_test": lambda: benford.benford_test(digits),
        "summary_statistics": lambda: stats.chosen_statistics(rows),
    }


def _as_money(totals: DataFrame) -> DataFrame:
    """Sums of sums in the type that sums of payments have."""
    return totals.withColumn("total", F.col("total").cast("decimal(28,2)"))


def control_total(table: DataFrame, name: str) -> DataFrame:
    """The table's rows and spend; the same spend in two tables shows that they agree."""
    column = next((c for c in SPEND_COLUMNS if c in table.columns), None)
    total = F.sum(column) if column else F.lit(None)
    return table.agg(F.count(F.lit(1)).alias("rows"), total.cast("decimal(38,2)").alias("spend")).select(
        F.lit(name).alias("table_name"), "rows", "spend")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard tables to a new run folder and return their control totals.

    The tables of earlier runs stay untouched, so a failed upload costs nothing.
    """
    out = run_dir(spark, "dashboard")
    tables = dashboard_tables(materialize(ledger(spark, data_dir).select(*COLUMNS), "ledger"))

    def write(name: str) -> DataFrame:
        write_table(tables[name](), f"{out}/{name}")
        return control_total(spark.read.parquet(f"{out}/{name}"), name)

    # Finding communities takes many short jobs, which leave room for the other tables.
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(write), name) for name in tables]
        return reduce(DataFrame.unionByName, [table.result() for table in started])
