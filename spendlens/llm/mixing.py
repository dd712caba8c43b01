"""Mixing sources to target weights.

Documents hang from a tree, for example collection, language, source.  A token
budget is handed down from the root: siblings share their parent's budget in
proportion to their weights, none gets more than its subtree can supply, and
what one cannot use goes to its siblings.  Because a subtree's supply is known
before its parent is divided, a shortage climbs to the parent's siblings only
once the whole subtree is used up.

A leaf may be read several times.  Full passes take every document; the last
one takes a prefix, in an order seeded by pass and document, until the leaf's
budget is reached.  The prefix ends at one hash value per leaf, found from token
sums of 4,096 hash ranges and the rows of a single range, so a leaf holding a
third of all documents is never sorted or gathered.

Defined results: a null level is its own branch, 'unknown'; documents without
tokens are never picked; a leaf's total passes its budget by less than one
document; documents that repeat an id within a leaf are picked together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import materialize
from spendlens.llm.text import words

Weights = Mapping[tuple[str, ...], float]


def word_tokens(text: Column) -> Column:
    """Tokens counted as words."""
    return F.size(words(F.coalesce(text, F.lit("")))).cast("long")


def _branch(levels: Mapping[str, str]) -> Column:
    return F.array(*[F.coalesce(F.expr(c).cast("string"), F.lit("unknown")) for c in levels.values()])


def _place(seed: int, turn: Column) -> Column:
    """A document's place in the seeded order of one pass."""
    return F.xxhash64(F.lit(seed), turn, "id")


def share_out(leaves: DataFrame, depth: int, budget: float, weights: Weights, epochs: int) -> DataFrame:
    """Add each leaf's ``budget`` to rows of (path, tokens).  Unlisted branches weigh 1."""
    rows = [(list(k), float(v)) for k, v in weights.items()] or [([], 1.0)]
    table = leaves.sparkSession.createDataFrame(rows, "branch array<string>, weight double")
    tree = leaves
    for k in range(1, depth + 1):
        named = table.select(F.col("branch").alias(f"b{k}"), F.col("weight").alias(f"w{k}"))
        tree = tree.withColumn(f"b{k}", F.slice("path", 1, k)).join(named, f"b{k}", "left").fillna(1.0, [f"w{k}"])
    wanted = F.least(*[F.col(f"w{k}") for k in range(1, depth + 1)], F.lit(1.0)) > 0
    tree = tree.withColumn("supply", F.when(wanted, F.col("tokens") * F.lit(float(epochs))).otherwise(0.0))

    parents = tree.agg(F.least(F.sum("supply"), F.lit(float(budget))).alias("budget")).withColumn("b0", F.lit("root"))
    tree = tree.withColumn("b0", F.lit("root"))
    for k in range(1, depth + 1):
        nodes = (
            tree.groupBy(f"b{k - 1}", f"b{k}").agg(F.sum("supply").alias("supply"), F.first(f"w{k}").alias("weight"))
            .where("supply > 0").join(parents, f"b{k - 1}")
        )
        parents = _fill(nodes, f"b{k - 1}", f"b{k}").select(f"b{k}", "budget")
    return tree.join(parents, f"b{depth}", "left").select("path", "tokens", F.coalesce("budget", F.lit(0.0)).alias("budget"))


def _fill(nodes: DataFrame, parent: str, child: str) -> DataFrame:
    """Divide each parent's budget: children short of their share are used up, the rest split what is left."""
    scarce = Window.partitionBy(parent).orderBy(F.col("supply") / F.col("weight"), child)
    before = scarce.rowsBetween(Window.unboundedPreceding, -1)
    onward = scarce.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    family = Window.partitionBy(parent)
    left = F.col("budget") - F.coalesce(F.sum("supply").over(before), F.lit(0.0))
    used_up = F.col("supply") * F.sum("weight").over(onward) <= left * F.col("weight") * (1 + 1e-12)
    rest = F.col("budget") - F.coalesce(F.sum(F.when(F.col("used_up"), F.col("supply"))).over(family), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("used_up"), F.col("weight"))).over(family)
    return nodes.withColumn("used_up", used_up).select(
        child, F.when(F.col("used_up"), F.col("supply")).otherwise(F.col("weight") * rest / open_weight).alias("budget")
    )


def plan_mix(
    measured: DataFrame, depth: int, budget_share: float, weights: Weights, epochs: int, seed: int
) -> DataFrame:
    """One row per leaf: full passes, and the last place taken in the pass after them.

    ``measured`` holds (id, path, n_tokens).  The result is stored, so that later
    joins know its size.
    """
    leaves = measured.groupBy("path").agg(F.sum("n_tokens").alias("tokens"))
    leaves = materialize(leaves.where("tokens > 0"), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    shared = share_out(leaves, depth, total * budget_share, weights, epochs)
    full = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    leaves = materialize(
        shared.withColumn("turns", full.cast("long"))
        .withColumn("rest", F.greatest(F.col("budget") - F.col("turns") * F.col("tokens"), F.lit(0.0))), "leaf-budgets"
    )
    placed = (
        measured.where("n_tokens > 0").join(leaves.where("rest >= 0.5").select("path", "turns", "rest"), "path")
        .select("path", "rest", "n_tokens", "id", _place(seed, F.col("turns")).alias("place"))
        .withColumn("range", F.shiftright("place", 52))
    )
    by_range = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        placed.groupBy("path", "range").agg(F.sum("n_tokens").alias("n"), F.first("rest").alias("rest"))
        .withColumn("earlier", F.coalesce(F.sum("n").over(by_range), F.lit(0)))
        .where("earlier < rest AND earlier + n >= rest").select("path", "range", "earlier")
    )
    by_place = Window.partitionBy("path").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        placed.join(last, ["path", "range"])
        .withColumn("start", F.col("earlier") + F.coalesce(F.sum("n_tokens").over(by_place), F.lit(0)))
        .where("start < rest").groupBy("path").agg(F.max("place").alias("cut"))
    )
    return materialize(leaves.join(cuts, "path", "left").select("path", "budget", "turns", "cut"), "mix")


def _copies(seed: int) -> Column:
    taken = F.coalesce(_place(seed, F.col("turns")) <= F.col("cut"), F.lit(False))
    return F.when(F.col("n_tokens") > 0, F.coalesce("turns", F.lit(0)) + taken.cast("long")).otherwise(0).cast("int")


def choose_documents(
    documents: DataFrame, levels: Mapping[str, str], weights: Weights, budget_share: float = 0.8, epochs: int = 2,
    seed: int = 42, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Every document with its branch, its tokens and how often the mix reads it (``copies``, 0 if not at all).

    ``levels`` names each level of the tree, from the top, with its SQL expression;
    ``budget_share`` is the mix's size relative to the documents' tokens;
    ``epochs`` bounds how often a leaf may be read.
    """
    measured = materialize(
        documents.select(F.col(id_column).alias("id"), _branch(levels).alias("path"),
                         word_tokens(F.col(text_column)).alias("n_tokens")), "measured"
    )
    plan = plan_mix(measured, len(levels), budget_share, weights, epochs, seed)
    return measured.join(plan, "path", "left").select(
        F.col("id").alias(id_column), *[F.col("path")[k].alias(n) for k, n in enumerate(levels)],
        "n_tokens", _copies(seed).alias("copies"),
    )


def mixed_documents(
    documents: DataFrame, levels: Mapping[str, str], weights: Weights, budget_share: float = 0.8, epochs: int = 2,
    seed: int = 42, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The mix itself: documents with all their columns, repeated as often as the mix reads them."""
    keyed = documents.select(
        F.struct("*").alias("document"), F.col(id_column).alias("id"), _branch(levels).alias("path"),
        word_tokens(F.col(text_column)).alias("n_tokens"),
    )
    measured = materialize(keyed.select("id", "path", "n_tokens"), "measured")
    plan = plan_mix(measured, len(levels), budget_share, weights, epochs, seed)
    copies = F.explode(F.array_repeat(F.lit(0), _copies(seed)))
    return keyed.join(plan, "path").select("document", copies.alias("again")).select("document.*")
