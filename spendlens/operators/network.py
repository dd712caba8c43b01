"""The vendor-unit spend network.

The graph is undirected and bipartite: vendors on one side, units (messes)
on the other, an edge per (vendor, unit) pair weighted by spend.  A node is
identified by ``(node_type, node)``, so a vendor and a unit with the same
text stay two nodes.  Every table here is an aggregation of the edge list,
which is itself a partial-then-final aggregation of the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VENDOR = "vendor"
MESS = "mess"
NAMED_UNITS = ("CDH-1", "CDH-2", "CAFE", "UNKNOWN")


def network_edges(ledger: DataFrame, vendor: str = "vendor", unit: str = "unit", amount: str = "amount") -> DataFrame:
    """Spend per (vendor, unit) pair and its share of all spend."""
    edges = ledger.groupBy(F.col(vendor).alias("vendor"), F.col(unit).alias("unit")).agg(
        F.sum(amount).alias("weight")
    )
    total = edges.agg(F.sum("weight")).scalar()
    return edges.withColumn("share", F.try_divide(F.col("weight").cast("double"), total.cast("double")))


def _endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(F.lit(VENDOR).alias("node_type"), F.col("vendor").alias("node"), "weight", F.col("unit").alias("other")).unionByName(
        edges.select(F.lit(MESS).alias("node_type"), F.col("unit").alias("node"), "weight", F.col("vendor").alias("other"))
    )


def network_nodes(edges: DataFrame) -> DataFrame:
    return _endpoints(edges).select("node_type", "node").distinct()


def weighted_degree(edges: DataFrame) -> DataFrame:
    """Sum of edge weights at every node."""
    return _endpoints(edges).groupBy("node_type", "node").agg(
        F.sum("weight").cast("decimal(38,2)").alias("weighted_degree")
    )


def degree_centrality(edges: DataFrame) -> DataFrame:
    """Neighbours ÷ (N − 1), N counting vendors and units together."""
    n = network_nodes(edges).agg(F.count(F.lit(1))).scalar()
    deg = _endpoints(edges).groupBy("node_type", "node").agg(F.count(F.lit(1)).alias("degree"))
    return deg.withColumn("degree_centrality", F.try_divide(F.col("degree").cast("double"), (n - 1).cast("double")))


def top_dependencies(edges: DataFrame, k: int = 10) -> DataFrame:
    """The k nodes of either type with the largest weighted degree, with centrality."""
    wd = weighted_degree(edges).join(degree_centrality(edges), ["node_type", "node"])
    order = [F.col("weighted_degree").desc(), F.col("node_type").asc(), F.col("node").asc()]
    top = wd.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "node_type", "node", "weighted_degree", "degree_centrality",
    )


def community_summary(membership: DataFrame, units=NAMED_UNITS) -> DataFrame:
    """Size, 0/1 presence of each named unit (mess nodes only) and the dominant one."""
    is_mess = F.col("node_type") == MESS
    flags = [F.max(F.when(is_mess & (F.col("node") == u), 1).otherwise(0)).cast("int").alias(_flag(u)) for u in units]
    out = membership.groupBy("community_id").agg(F.count(F.lit(1)).alias("size"), *flags)
    dominant = F.lit(None).cast("string")
    for u in reversed(units):
        dominant = F.when(F.col(_flag(u)) == 1, F.lit(u)).otherwise(dominant)
    return out.withColumn("dominant", dominant).orderBy("community_id")


def _flag(unit: str) -> str:
    return unit.lower().replace("-", "")


def network_summary(edges: DataFrame, membership: DataFrame) -> DataFrame:
    nodes = network_nodes(edges).agg(F.count(F.lit(1))).scalar()
    n_edges = edges.agg(F.count(F.lit(1))).scalar()
    comm = membership.agg(F.countDistinct("community_id").alias("communities"), F.first("modularity").alias("modularity"))
    return comm.select(nodes.alias("nodes"), n_edges.alias("edges"), "communities", "modularity")
