"""Vendor-unit network jobs over the cleaned sheets and over the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import run_dir, work_dir
from spendlens.operators import communities as cm
from spendlens.operators import network as net
from spendlens.operators import warehouse as wh
from spendlens.plans.dashboard import ledger
from spendlens.sources.sinks import write_table
from spendlens.sources.tables import DIM_UNIT, DIM_VENDOR, FACT, read_table


def _edges(spark, data_dir):
    work_dir(spark)
    return net.network_edges(ledger(spark, data_dir)).checkpoint(eager=True)


def network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return net.network_edges(ledger(spark, data_dir))


def network_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return net.network_nodes(network_edges(spark, data_dir))


def weighted_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return net.weighted_degree(network_edges(spark, data_dir))


def degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return net.degree_centrality(network_edges(spark, data_dir))


def greedy_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.detect(_edges(spark, data_dir), "greedy")


def louvain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.detect(_edges(spark, data_dir), "louvain")


def community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return net.community_summary(greedy_communities(spark, data_dir))


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = _edges(spark, data_dir)
    return net.network_summary(edges, cm.detect(edges, "greedy"))


def warehouse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per (vendor name, unit name) as stored; nulls as 0, unnamed nodes left out."""
    fact = read_table(spark, data_dir, FACT).groupBy("vendor_id", "mess_unit_id").agg(
        F.sum(F.coalesce("amount", F.lit(0))).alias("amount")
    )
    vendors = read_table(spark, data_dir, DIM_VENDOR).where(F.col("vendor_name").isNotNull())
    units = read_table(spark, data_dir, DIM_UNIT).where(F.col("mess_unit_name").isNotNull())
    rows = wh.star_join(fact, None, vendors, units).select(
        F.col("vendor_name").alias("vendor"),
        F.col("mess_unit_name").alias("unit"),
        "amount",
    )
    return net.network_edges(rows).withColumn("weight", F.col("weight").cast("decimal(22,2)"))


def vendor_network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 dependency nodes of the warehouse network.

    Side outputs in a new run folder: ``summary`` (node, edge and community
    counts with modularity), ``communities`` and ``community_summary``.
    """
    work_dir(spark)
    edges = warehouse_edges(spark, data_dir).checkpoint(eager=True)
    membership = cm.detect(edges, "greedy")
    out = run_dir(spark, "vendor_network")
    write_table(membership, f"{out}/communities")
    stored = spark.read.parquet(f"{out}/communities")
    write_table(net.network_summary(edges, stored), f"{out}/summary")
    write_table(net.community_summary(stored), f"{out}/community_summary")
    return net.top_dependencies(edges, 10)
