"""Frequent itemsets, closed and maximal sets, and association rules.

Two miners give the same itemsets:

* ``fpgrowth`` - Spark MLlib's parallel FP-Growth.
* ``apriori`` - level by level with DataFrame joins: the baskets' occurrences
  of each frequent (k-1)-set are extended by the basket's larger frequent
  items, counted, and kept when frequent.  Each level is checkpointed, so
  lineage stays short however many levels there are.

The support threshold is applied as an exact basket count
``c = ceil(min_support · n)`` (with rational arithmetic), never as a
floating-point fraction, so an item in 7 of 100 baskets is frequent at 0.07.
Confidence and lift cuts are likewise decided on integer counts.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import materialize, work_dir
from spendlens.functions.formatting import fixed
from spendlens.operators.ranking import with_positions

ITEMSET_SCHEMA = "items array<string>, size int, baskets bigint, support double"


def min_count(min_support: float, n: int) -> int:
    """Smallest basket count that reaches ``min_support`` of ``n`` baskets, exactly."""
    return max(1, math.ceil(Fraction(str(min_support)) * n))


def _finish(sets: DataFrame, n: int) -> DataFrame:
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("baskets").cast("bigint").alias("baskets"),
        (F.col("baskets") / F.lit(n)).alias("support"),
    )


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float = 0.05,
    method: str = "fpgrowth",
    max_len: int | None = None,
    items: str = "items",
) -> DataFrame:
    """Every itemset contained in at least ``ceil(min_support · n)`` baskets."""
    spark = baskets.sparkSession
    n = baskets.count()
    if n == 0:
        return spark.createDataFrame([], ITEMSET_SCHEMA)
    c = min_count(min_support, n)
    if method == "fpgrowth":
        from pyspark.ml.fpm import FPGrowth

        # Halfway below the exact count, so floating point cannot drop a
        # set that holds exactly c baskets.
        model = FPGrowth(itemsCol=items, minSupport=(c - 0.5) / n, minConfidence=1.0).fit(
            baskets.select(items)
        )
        sets = model.freqItemsets.select(F.col("items"), F.col("freq").alias("baskets"))
        if max_len:
            sets = sets.where(F.size("items") <= max_len)
        return _finish(sets, n)
    if method == "apriori":
        return _finish(_apriori(baskets.select(items), c, max_len, items), n)
    raise ValueError(f"unknown method {method!r}")


def _apriori(baskets: DataFrame, c: int, max_len: int | None, items: str) -> DataFrame:
    spark = baskets.sparkSession
    work_dir(spark)
    keyed = baskets.select(F.monotonically_increasing_id().alias("bid"), F.col(items).alias("items"))
    long = keyed.select("bid", F.explode(F.array_distinct("items")).alias("item"))
    frequent_items = long.groupBy("item").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= c)
    # Only frequent items can be part of a frequent set.
    long = long.join(frequent_items.select("item"), "item", "left_semi").checkpoint(eager=True)
    level = frequent_items.select(F.array("item").alias("items"), "baskets").checkpoint(eager=True)
    found = [level]
    occurrences = long.select("bid", F.array("item").alias("items"), F.col("item").alias("last"))
    k = 1
    while (max_len is None or k < max_len) and level.take(1):
        extended = (
            occurrences.join(long.withColumnRenamed("item", "next"), "bid")
            .where(F.col("next") > F.col("last"))
            .select("bid", F.concat("items", F.array("next")).alias("items"), F.col("next").alias("last"))
        )
        level = (
            extended.groupBy("items").agg(F.count(F.lit(1)).alias("baskets"))
            .where(F.col("baskets") >= c)
            .checkpoint(eager=True)
        )
        occurrences = extended.join(level.select("items"), "items", "left_semi").checkpoint(eager=True)
        found.append(level)
        k += 1
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def _drop_one_subsets(itemsets: DataFrame) -> DataFrame:
    """For each set of 2+ items, every subset with one item removed, with its count."""
    subsets = F.transform(
        F.sequence(F.lit(0), F.size("items") - 1),
        lambda i: F.filter("items", lambda x, j: j != i),
    )
    return itemsets.where(F.size("items") >= 2).select(
        F.explode(subsets).alias("items"), F.col("baskets").alias("super_baskets")
    )


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Sets with no frequent proper superset of the same count.

    Checking immediate supersets suffices: a larger superset of equal count
    implies an immediate one of equal count.
    """
    hit = _drop_one_subsets(itemsets).select("items", F.col("super_baskets").alias("baskets")).distinct()
    return itemsets.join(hit, ["items", "baskets"], "left_anti").select(*itemsets.columns)


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Sets with no frequent proper superset at all."""
    covered = _drop_one_subsets(itemsets).select("items").distinct()
    return itemsets.join(covered, "items", "left_anti").select(*itemsets.columns)


def same_sets(a: DataFrame, b: DataFrame) -> bool:
    """Whether two itemset tables hold the same (items, baskets) rows."""
    a = a.select("items", "baskets")
    b = b.select("items", "baskets")
    return not a.exceptAll(b).take(1) and not b.exceptAll(a).take(1)


def association_rules(itemsets: DataFrame, n: int, min_confidence: float = 0.6) -> DataFrame:
    """Every split A → C of every frequent set of 2+ items, with standard metrics.

    Consequents grow by one item at a time.  Moving an item from A to C never
    raises the confidence, so a split below the cut is not grown further, and
    long itemsets cost only the rules they give.  Antecedent and consequent
    counts come from equi-joins back to the itemsets (every subset of a
    frequent set is frequent).  The confidence cut is exact:
    count(S) · q ≥ count(A) · p for min_confidence = p / q.
    """
    conf = Fraction(str(min_confidence))
    counts = itemsets.select("items", "baskets")
    antecedents = counts.toDF("antecedents", "cA")
    splits = counts.where(F.size("items") >= 2).select(
        "items", F.col("baskets").alias("cS"), F.lit(0).alias("last"), F.slice("items", 1, 0).alias("consequents")
    )
    found = []
    while not found or not splits.isEmpty():
        longer = splits.where(F.col("last") < F.size("items")).select(
            "items", "cS", "consequents", F.explode(F.sequence(F.col("last") + 1, F.size("items"))).alias("last")
        )
        longer = longer.withColumn("consequents", F.concat("consequents", F.array(F.element_at("items", F.col("last")))))
        longer = longer.withColumn("antecedents", F.array_except("items", "consequents"))
        kept = longer.join(antecedents, "antecedents").where(
            F.col("cS") * conf.denominator >= F.col("cA") * conf.numerator
        )
        found.append(materialize(kept, "rules"))
        splits = found[-1].select("items", "cS", "last", "consequents")
    rules = reduce(DataFrame.unionByName, found).join(counts.toDF("consequents", "cC"), "consequents")
    return rules.select("antecedents", "consequents", *rule_metrics(n))


def rule_metrics(n: int) -> list[Column]:
    nn = F.lit(float(n))
    s = F.col("cS") / nn
    sa = F.col("cA") / nn
    sc = F.col("cC") / nn
    confidence = F.col("cS") / F.col("cA")
    lift = F.col("cS") * nn / (F.col("cA") * F.col("cC"))
    leverage = s - sa * sc
    zhang_den = F.greatest(s * (1 - sa), sa * (sc - s))
    return [
        sa.alias("antecedent_support"),
        sc.alias("consequent_support"),
        s.alias("support"),
        confidence.alias("confidence"),
        lift.alias("lift"),
        leverage.alias("leverage"),
        F.when(F.col("cS") != F.col("cA"), (1 - sc) / (1 - confidence)).alias("conviction"),
        F.when(zhang_den != 0, leverage / zhang_den).alias("zhang"),
        (s / (sa + sc - s)).alias("jaccard"),
        F.when(F.col("cC") != F.lit(n), (confidence - sc) / (1 - sc)).alias("certainty"),
        ((s / sa + s / sc) / 2).alias("kulczynski"),
        F.col("cS").alias("__cS"), F.col("cA").alias("__cA"), F.col("cC").alias("__cC"),
    ]


def strong_rules(rules: DataFrame, n: int, min_lift: float = 1.0, strict: bool = False, k: int | None = None) -> DataFrame:
    """Rules with lift at or above ``min_lift`` (above, with ``strict``), ranked.

    The lift cut is exact on counts: count(S) · n · q ≥ count(A) · count(C) · p
    for min_lift = p / q.  Ranks go by lift descending, then by the joined
    antecedent and consequent text; the ranking is a distributed sort.
    """
    lift = Fraction(str(min_lift))
    lhs = F.col("__cS") * F.lit(n) * lift.denominator
    rhs = F.col("__cA") * F.col("__cC") * lift.numerator
    kept = rules.where(lhs > rhs if strict else lhs >= rhs)
    keyed = kept.withColumn("__neg_lift", -F.col("lift")).withColumn(
        "__a", F.array_join("antecedents", ", ")
    ).withColumn("__c", F.array_join("consequents", ", "))
    ranked = with_positions(keyed, ["__neg_lift", "__a", "__c"], position="rank")
    ranked = ranked.withColumn("rank", F.col("rank").cast("int")).drop("__neg_lift", "__a", "__c")
    if k:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def rule_report(strong: DataFrame) -> DataFrame:
    """Display text: joined items, support and lift to 3 places, confidence in %."""
    return strong.select(
        "rank",
        F.array_join(F.array_sort("antecedents"), ", ").alias("antecedents"),
        F.array_join(F.array_sort("consequents"), ", ").alias("consequents"),
        fixed(F.col("support"), 3).alias("support"),
        F.concat(fixed(F.col("confidence") * 100.0, 3), F.lit("%")).alias("confidence"),
        fixed(F.col("lift"), 3).alias("lift"),
    ).orderBy("rank")


def rule_graph(strong: DataFrame, k: int = 10) -> DataFrame:
    """Item → item edges of the top-k rules, weight = lift to 2 places.

    When several of these rules give the same edge, the lowest-ranked one
    (largest rank, lowest lift) sets the weight.
    """
    top = strong.where(F.col("rank") <= k)
    edges = top.select(
        F.explode("antecedents").alias("src"), "consequents", "rank", "lift"
    ).select("src", F.explode("consequents").alias("dst"), "rank", "lift")
    return edges.groupBy("src", "dst").agg(
        F.max_by(fixed(F.col("lift"), 2).cast("double"), F.col("rank")).alias("weight")
    ).orderBy("src", "dst")
