"""Quality filtering by a learned decision list.

Each text is reduced to a handful of counts.  Sequential covering then learns,
from labelled texts, an ordered list of threshold conjunctions such as
``symbols_per_word >= 0.4 AND mean_word < 9``: each rule is grown literal by
literal on one part of the labelled rows, pruned on the other, and the texts it
covers are set aside before the next rule is grown.  The finished list is one
Spark conditional expression, so filtering is a narrow projection.

Learning only ever brings class counts per threshold to the session, never
rows: every step is one aggregation over the labelled statistics.

Defined results: a null text counts as empty; an empty text has zero in every
count; rows without a label, or with a null one, teach nothing; with no usable
labels the list is empty and only the base rule decides.  Input columns other
than the key and the text are never read, so their names cannot clash.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import materialize
from spendlens.llm.text import bind, replace_each, without_white_space, words

SYMBOLS = "#*$%&|<>"
MARKS = "!?"

#: Ratios a rule may test, from the counts of ``text_counts``.
FEATURES = {
    "symbols_per_word": lambda s: s["n_symbols"] / F.greatest(s["n_words"], F.lit(1)),
    "marks_per_word": lambda s: s["n_marks"] / F.greatest(s["n_words"], F.lit(1)),
    "mean_word": lambda s: s["word_chars"] / F.greatest(s["n_words"], F.lit(1)),
    "words_per_line": lambda s: s["n_words"] / F.greatest(s["n_lines"], F.lit(1)),
    "repeated_words": lambda s: s["n_repeat_words"] / F.greatest(s["n_words"], F.lit(1)),
    "repeated_lines": lambda s: s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1)),
}


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Windows are compared by 64-bit hash.  Sorting them with their positions
    brings equal ones together; the covered words are then counted along the
    positions in text order.
    """

    def starts(ordered):
        pairs = F.transform(
            ordered,
            lambda x, i: F.when(
                x["h"] == F.get(ordered, i + 1)["h"], F.array(x["i"], F.get(ordered, i + 1)["i"])
            ),
        )
        return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

    def covered(positions):
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(
            positions, start,
            lambda a, i: F.struct(
                (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")
            ),
            lambda a: a["n"],
        )

    def from_hashes(hashes):
        keyed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            bind(F.sort_array(keyed), lambda ordered: covered(starts(ordered))),
        ).otherwise(0)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda i: F.xxhash64(tokens[i], tokens[i + 1], tokens[i + 2]),
    )
    return F.when(F.size(tokens) > 3, bind(windows, from_hashes)).otherwise(0)


def text_counts(text: Column) -> Column:
    """The counts that rules are built from, as one struct."""
    text = F.coalesce(text, F.lit(""))
    solid = without_white_space(text)
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(without_white_space(line)) > 0)

    def removed(characters):
        return F.length(text) - F.length(replace_each(text, characters, ""))

    by_word = bind(words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("r")))
    by_line = bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d")))
    return bind(
        F.struct(by_word.alias("w"), by_line.alias("l")),
        lambda s: F.struct(
            s["w"]["n"].cast("long").alias("n_words"),
            F.length(solid).cast("long").alias("word_chars"),
            removed(SYMBOLS).cast("long").alias("n_symbols"),
            (s["l"]["n"] - s["l"]["d"]).cast("long").alias("n_dup_lines"),
            s["w"]["r"].cast("long").alias("n_repeat_words"),
            removed(MARKS).cast("long").alias("n_marks"),
            s["l"]["n"].cast("long").alias("n_lines"),
        ),
    )


def base_failed(counts: Column) -> Column:
    """Too short to judge, or mostly made of repeated phrases."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


@dataclass(frozen=True)
class Literal:
    """``feature >= threshold``, or ``feature < threshold`` when not ``above``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, counts: Column) -> Column:
        value = FEATURES[self.feature](counts)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Literal, ...]


def covers(rule: Rule, counts: Column) -> Column:
    out = F.lit(True)
    for literal in rule:
        out = out & literal.holds(counts)
    return out


def accepted(rules: list[Rule], counts: Column) -> Column:
    """The decision list as one ordered conditional: the first rule that covers a text rejects it."""
    out = F.when(base_failed(counts), False)
    for rule in rules:
        out = out.when(covers(rule, counts), False)
    return out.otherwise(True)


def labelled_sample(labels: DataFrame, max_rows: int, key: str = "doc_id", label: str = "quality") -> DataFrame:
    """At most ``max_rows`` labelled keys, picked by key hash so that reruns pick the same."""
    usable = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    usable = usable.groupBy(F.col(key).alias("key")).agg(F.min(F.col(label).cast("int")).alias("good"))
    return usable.orderBy(F.xxhash64("key"), "key").limit(max_rows)


def learn_rules(
    sample: DataFrame,
    max_literals: int = 3,
    steps: int = 24,
    min_precision: float = 0.9,
    min_covered: int = 8,
) -> list[Rule]:
    """Learn rejecting rules from rows of (key, counts, good).

    ``steps`` thresholds are tried for each feature, at its quantiles.  A rule
    is kept if it covers ``min_covered`` or more of the held-back third and at least
    ``min_precision`` of those are bad; learning stops at the first rule that falls
    short, at the latest when the held-back rows are used up.
    """
    rows = sample.where(~base_failed(F.col("counts"))).select(
        "good", (F.pmod(F.xxhash64("key", F.lit(7)), F.lit(3)) > 0).alias("grow"), "counts"
    )
    at = [(k + 0.5) / steps for k in range(steps)]
    found = rows.agg(
        *[F.percentile_approx(f(F.col("counts")), at, 1000).alias(n) for n, f in FEATURES.items()]
    ).first()
    cuts = {n: sorted(set(found[n] or ())) for n in FEATURES}

    rules: list[Rule] = []
    while True:
        left = rows
        for rule in rules:
            left = left.where(~covers(rule, F.col("counts")))
        rule = _prune(left.where(~F.col("grow")), _grow(left.where("grow"), cuts, max_literals),
                      min_precision, min_covered)
        if not rule:
            return rules
        rules.append(rule)


def _grow(rows: DataFrame, cuts: dict, max_literals: int) -> Rule:
    """Add the literal of greatest information gain until none helps."""
    rule: Rule = ()
    while len(rule) < max_literals:
        counts = _class_counts(rows.where(covers(rule, F.col("counts"))), cuts)
        totals = counts.pop("", (0, 0))
        bad, good = totals
        if not bad or not good:
            break
        best, gain = None, 1e-9
        for name, by_bin in counts.items():
            above = [0, 0]
            for k in range(len(cuts[name]), 0, -1):
                above = [a + b for a, b in zip(above, by_bin.get(k, (0, 0)))]
                for up, (p, n) in ((True, above), (False, [bad - above[0], good - above[1]])):
                    if p and (g := p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good)))) > gain:
                        best, gain = Literal(name, up, cuts[name][k - 1]), g
        if best is None:
            break
        rule += (best,)
    return rule


def _class_counts(rows: DataFrame, cuts: dict) -> dict:
    """(bad, good) rows by feature and by number of thresholds reached; all rows under ''."""
    bins = [
        F.struct(
            F.lit(name).alias("feature"),
            sum((FEATURES[name](F.col("counts")) >= c).cast("int") for c in at).alias("bin"),
        )
        for name, at in cuts.items() if at
    ]
    out: dict = defaultdict(dict)
    if not bins:
        return {"": (0, 0)}
    counted = (
        rows.select("good", F.explode(F.array(*bins)).alias("b"))
        .groupBy("b").agg(F.count_if(F.col("good") == 0).alias("bad"), F.count_if(F.col("good") != 0).alias("ok"))
    )
    for r in counted.collect():
        out[r["b"]["feature"]][r["b"]["bin"]] = (r["bad"], r["ok"])
    one = next(iter(out.values()), {})
    out[""] = (sum(b for b, _ in one.values()), sum(g for _, g in one.values()))
    return out


def _prune(rows: DataFrame, rule: Rule, min_precision: float, min_covered: int) -> Rule:
    """The prefix of the rule that does best on rows it was not grown on, or nothing."""
    if not rule:
        return ()
    heads = [rule[: k + 1] for k in range(len(rule))]
    sums = [
        F.count_if(covers(h, F.col("counts")) & (F.col("good") == label)).alias(f"n{k}_{label}")
        for k, h in enumerate(heads) for label in (0, 1)
    ]
    row = rows.agg(*sums).first()
    scored = [
        ((row[f"n{k}_0"] - row[f"n{k}_1"]) / n, -k, row[f"n{k}_0"] / n)
        for k in range(len(heads))
        if (n := row[f"n{k}_0"] + row[f"n{k}_1"]) >= min_covered
    ]
    if not scored or (best := max(scored))[2] < min_precision:
        return ()
    return heads[-best[1]]


def learn_from_documents(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> list[Rule]:
    """Learn rules from the labelled documents; ``max_rows`` bounds the sample, and so the broadcast."""
    picked = F.broadcast(labelled_sample(labels, max_rows))
    sample = (
        documents.select(F.col("doc_id").alias("key"), "text").join(picked, "key")
        .select("key", text_counts(F.col("text")).alias("counts"), "good")
    )
    return learn_rules(materialize(sample, "labelled-counts"))


def keep_good(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass, with all their columns."""
    return documents.where(bind(text_counts(F.col("text")), lambda c: accepted(rules, c)))


def judge_documents(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Every document with its counts, the base rule's finding and the verdict.

    The counts are stored once; learning and judging both read them there.
    """
    counted = materialize(
        documents.select("doc_id", text_counts(F.col("text")).alias("counts")), "text-counts"
    )
    sample = counted.withColumnRenamed("doc_id", "key").join(F.broadcast(labelled_sample(labels, max_rows)), "key")
    rules = learn_rules(materialize(sample, "labelled-counts"))
    counts = F.col("counts")
    return counted.select(
        "doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines",
        "counts.n_repeat_words", base_failed(counts).alias("base_failed"), accepted(rules, counts).alias("kept"),
    )
