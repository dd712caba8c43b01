"""Basket-mining jobs: which vendors are bought together.

Dashboard jobs mine baskets of clean vendor names per (day, unit) from the
uploaded sheets; the export job mines the warehouse with canonical vendor
names per (date, stored unit name).  Baskets are checkpointed once per job:
they are far smaller than the ledger and every later step reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import materialize, run_dir, work_dir
from spendlens.operators import baskets as bk
from spendlens.operators import itemsets as its
from spendlens.operators import warehouse as wh
from spendlens.plans.dashboard import ledger
from spendlens.sources.sinks import write_csv_report, write_table
from spendlens.sources.tables import DIM_DATE, DIM_UNIT, DIM_VENDOR, FACT, VENDOR_ALIASES, read_table

MIN_SUPPORT = 0.05
MIN_CONFIDENCE = 0.6
MIN_LIFT = 1.0
RULE_COLUMNS = (
    "antecedents", "consequents", "antecedent_support", "consequent_support", "support",
    "confidence", "lift", "leverage", "conviction", "zhang", "jaccard", "certainty", "kulczynski",
)


def ledger_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    work_dir(spark)
    return bk.baskets(ledger(spark, data_dir), ("day", "unit"), "vendor_clean").checkpoint(eager=True)


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.baskets(ledger(spark, data_dir), ("day", "unit"), "vendor_clean")


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.basket_stats(ledger_baskets(spark, data_dir))


def basket_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.basket_items(baskets(spark, data_dir))


def item_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.item_frequency(baskets(spark, data_dir), k=10)


def cooccurrence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.cooccurrence(ledger_baskets(spark, data_dir), k=10)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return its.frequent_itemsets(ledger_baskets(spark, data_dir), MIN_SUPPORT, "fpgrowth")


def frequent_itemsets_levelwise(spark: SparkSession, data_dir: str, max_len: int | None = None) -> DataFrame:
    return its.frequent_itemsets(ledger_baskets(spark, data_dir), MIN_SUPPORT, "apriori", max_len=max_len)


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return its.closed_itemsets(_frequent(ledger_baskets(spark, data_dir)))


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return its.maximal_itemsets(_frequent(ledger_baskets(spark, data_dir)))


def _frequent(b: DataFrame) -> DataFrame:
    """The frequent itemsets, mined once and stored."""
    return materialize(its.frequent_itemsets(b, MIN_SUPPORT, "fpgrowth"), "itemsets")


def _agreement(b: DataFrame, fp: DataFrame) -> DataFrame:
    ap = its.frequent_itemsets(b, MIN_SUPPORT, "apriori")
    closed_fp, closed_ap = its.closed_itemsets(fp), its.closed_itemsets(ap)
    max_fp, max_ap = its.maximal_itemsets(fp), its.maximal_itemsets(ap)
    spark = b.sparkSession
    return spark.createDataFrame(
        [(closed_fp.count(), max_fp.count(), its.same_sets(closed_fp, closed_ap), its.same_sets(max_fp, max_ap))],
        "closed_sets bigint, maximal_sets bigint, closed_match boolean, maximal_match boolean",
    )


def miner_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ledger_baskets(spark, data_dir)
    return _agreement(b, _frequent(b))


def _rules(b: DataFrame) -> tuple[DataFrame, int]:
    n = b.count()
    return its.association_rules(_frequent(b), n, MIN_CONFIDENCE), n


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    rules, _ = _rules(ledger_baskets(spark, data_dir))
    return rules.select(*RULE_COLUMNS)


def strong_rules_of(b: DataFrame) -> DataFrame:
    rules, n = _rules(b)
    return its.strong_rules(rules, n, MIN_LIFT)


def _strong(spark, data_dir):
    return strong_rules_of(ledger_baskets(spark, data_dir))


def strong_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strong(spark, data_dir).select(
        "rank", "antecedents", "consequents", "support", "confidence", "lift"
    ).orderBy("rank")


def mining_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ledger_baskets(spark, data_dir)
    n = b.count()
    sets = _frequent(b)
    strong = its.strong_rules(its.association_rules(sets, n, MIN_CONFIDENCE), n, MIN_LIFT)
    s = strong.agg(F.count(F.lit(1)).alias("rules"), F.max("lift").alias("max_lift"))
    return s.select(
        F.lit(n).cast("bigint").alias("baskets"),
        F.lit(sets.count()).cast("bigint").alias("itemsets"),
        "rules", "max_lift",
    )


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return its.rule_report(_strong(spark, data_dir))


def warehouse_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets of canonical vendor names per (date, unit name as stored)."""
    fact = read_table(spark, data_dir, FACT)
    names = wh.vendor_canonical_map(read_table(spark, data_dir, DIM_VENDOR), read_table(spark, data_dir, VENDOR_ALIASES))
    rows = wh.star_join(
        fact.select("date_id", "vendor_id", "mess_unit_id"),
        read_table(spark, data_dir, DIM_DATE).select("date_id", "full_date"),
        names.select("vendor_id", "canonical"),
        read_table(spark, data_dir, DIM_UNIT).where(F.col("mess_unit_name").isNotNull()).select(
            "mess_unit_id", "mess_unit_name"
        ),
    )
    work_dir(spark)
    return bk.baskets(rows, ("full_date", "mess_unit_name"), "canonical").checkpoint(eager=True)


def _export_rules(spark, data_dir):
    b = warehouse_baskets(spark, data_dir)
    n, sets = b.count(), _frequent(b)
    rules = its.association_rules(sets, n, MIN_CONFIDENCE)
    return b, sets, its.strong_rules(rules, n, MIN_LIFT, strict=True)


def association_rules_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the warehouse, check both miners agree, write every strong rule to CSV.

    Side outputs in a new run folder: ``rules_csv`` (headed CSV, item sets
    joined as text), ``basket_stats``, ``item_frequency``, ``cooccurrence``
    and ``rule_graph``.  Raises if the two miners disagree.
    """
    b, sets, strong = _export_rules(spark, data_dir)
    agree = _agreement(b, sets).first()
    if not (agree["closed_match"] and agree["maximal_match"]):
        raise RuntimeError("level-wise and FP-Growth mining disagree on closed or maximal itemsets")
    out = run_dir(spark, "rules_export")
    result = strong.select("rank", *RULE_COLUMNS)
    write_csv_report(result.orderBy("rank"), f"{out}/rules_csv")
    write_table(bk.basket_stats(b), f"{out}/basket_stats")
    write_table(bk.item_frequency(b, 10), f"{out}/item_frequency")
    write_table(bk.cooccurrence(b, 10), f"{out}/cooccurrence")
    write_table(its.rule_graph(strong, 10), f"{out}/rule_graph")
    return result.orderBy("rank")


def rule_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, strong = _export_rules(spark, data_dir)
    return its.rule_graph(strong, 10)
