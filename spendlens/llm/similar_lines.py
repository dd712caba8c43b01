"""Line deduplication: drop lines that repeat an earlier one, up to one edited character.

Two lines are within one edit if deleting at most one character from each
leaves the same text.  So every line is hashed once whole and once for each
character left out, and equal hashes meet.  Because only the earliest partner
matters, a key keeps its earliest line instead of pairs, and a key shared by
many lines costs no more than its rows.  The edit distance to that partner is
then verified.

Writing out a line's whole neighbourhood is only needed if some other line can
be near: one edit leaves three quarters of a line alone, so lines that no other
line of equal or neighbouring length matches in three quarters are left out first.

Defined results: documents are ordered by id, lines by number; a line counts as
a repeat whether or not the earlier one is itself dropped.  Lines without a word
always stay.  Lines of any length may differ by the edit, so of several lines of
one character only the first stays.  A null text has no lines to drop; rows with a
null id come first; texts that share an id are documents of their own, in a fixed
order; a row that is repeated whole is one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import materialize
from spendlens.llm.kept_rows import version
from spendlens.llm.text import without_white_space


def _part_keys(line: Column) -> Column:
    """Hashes of the line without each quarter, as the shorter and as the longer of two lines one character apart."""

    def without(length, k):
        start, end = _quarter(length, F.lit(k))
        tail = F.substring(line, F.length(line) - length + end + 1, length - end)
        return F.xxhash64(length, F.lit(k), F.substring(line, F.lit(1), start), tail)

    return F.array(*[without(F.length(line) - less, k) for less in (0, 1) for k in range(4)])


def _quarter(length: Column, k: Column) -> tuple[Column, Column]:
    return tuple(F.floor(length * q / 4).cast("int") for q in (k, k + 1))


def _open_places(line: Column, parts: Column) -> Column:
    """The characters an edit may touch, given which of ``_part_keys`` another line shares."""

    def places(part):
        start, end = _quarter(F.length(line) - F.floor(part / 4).cast("int"), part % 4)
        return F.sequence(start + 1, F.least(end + 1, F.length(line)))

    return F.array_distinct(F.flatten(F.transform(parts, places)))


def _neighbourhood(line: Column, places: Column) -> Column:
    """(key, role) for the line itself and for its one-character deletions at ``places``.

    Deletions are keyed twice: with the place, where two lines with the same
    rest differ in that one character, and without it, to meet a whole line.
    """
    def rest(p):
        return F.concat(F.substring(line, F.lit(1), p - 1), F.substring(line, p + 1, F.length(line)))

    def entry(key, role):
        return F.struct(key.alias("key"), F.lit(role).alias("role"))

    return F.concat(
        F.array(entry(F.xxhash64(line), "whole")),
        F.transform(places, lambda p: entry(F.xxhash64(rest(p)), "shorter")),
        F.transform(places, lambda p: entry(F.xxhash64(rest(p), p), "changed")),
    )


def earlier_neighbours(lines: DataFrame) -> DataFrame:
    """(hash, near): the earliest place of another line within one edit.

    ``lines`` holds distinct lines: hash, line, ``place``, where it first occurs, and
    ``parts``, the numbers of the part keys it shares.
    """
    keys = lines.select("hash", "line", "place", F.explode(_neighbourhood(F.col("line"), _open_places(F.col("line"), F.col("parts")))).alias("k")).select(
        "hash", "place", "k.key", "k.role")
    keys = materialize(keys, "line-variants")
    first = F.min(F.struct("place", "hash")).alias("first")
    met = keys.groupBy("key", "role").agg(first).where(F.col("first").isNotNull())
    meets = F.when(F.col("role") == "whole", "shorter").when(F.col("role") == "shorter", "whole").otherwise("changed")
    near = (
        keys.withColumn("role", meets).join(met, ["key", "role"]).where(F.col("first.place") < F.col("place"))
        .groupBy("hash").agg(F.min("first").alias("first"))
    )
    other = lines.select(F.col("hash").alias("other"), F.col("line").alias("other_line"))
    return (
        near.select("hash", "first.place", F.col("first.hash").alias("other"))
        .join(lines.select("hash", "line"), "hash").join(other, "other")
        .where(F.levenshtein("line", "other_line") <= 1).select("hash", F.col("place").alias("near"))
    )


def repeated_lines(documents: DataFrame) -> DataFrame:
    """One row per document: its id, its number of lines and the numbers, from 0, of those to drop."""
    return _repeated_lines(documents).drop("version")


def _repeated_lines(documents: DataFrame) -> DataFrame:
    document = ["doc_id", "version"]
    documents = documents.select("doc_id", version(F.col("text")).alias("version"), "text")
    text = documents.select(*document, F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("number", "line"))
    text = text.where(F.length(without_white_space(F.col("line"))) > 0)
    place = F.struct(*document, "number").alias("place")
    found = materialize(
        text.select(*document, "number", F.xxhash64("line").alias("hash"), _part_keys(F.col("line")).alias("parts")), "lines"
    )
    first = materialize(
        found.groupBy("hash").agg(F.min(place).alias("place"), F.count(F.lit(1)).alias("n"), F.first("parts").alias("parts")),
        "distinct-lines",
    )
    parts = first.select("hash", F.posexplode("parts").alias("number", "part"))
    shared = parts.groupBy("part").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a != b").select("part")
    close = parts.join(shared, "part", "left_semi").groupBy("hash").agg(F.collect_set("number").alias("parts"))
    close = materialize(close, "close-lines")
    lines = text.select(F.xxhash64("line").alias("hash"), "line").join(close, "hash")
    lines = lines.groupBy("hash").agg(F.first("line").alias("line"), F.first("parts").alias("parts"))
    lines = materialize(lines.join(first.select("hash", "place"), "hash"), "close-texts")

    repeats = first.join(earlier_neighbours(lines), "hash", "left").where("n > 1 OR near IS NOT NULL")
    # Stored, so that Spark can split a line that very many documents hold when it joins them.
    repeats = materialize(repeats.select("hash", F.least("place", "near").alias("earliest")), "repeated-lines")
    dropped = (
        found.select(*document, "number", "hash").join(repeats, "hash").where(F.struct(*document, "number") > F.col("earliest"))
        .groupBy(*document).agg(F.array_sort(F.collect_set("number")).alias("dropped"))
    )
    counted = documents.groupBy(*document).agg(F.max(F.size(F.split(F.coalesce("text", F.lit("")), "\n"))).alias("n_lines"))
    same = counted["doc_id"].eqNullSafe(dropped["doc_id"]) & (counted["version"] == dropped["version"])
    return counted.join(dropped, same, "left").select(
        *[counted[c] for c in document], "n_lines", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with all their columns, their texts without the repeated lines."""
    found = _repeated_lines(documents).select(F.struct("doc_id", "version").alias("_id"), F.col("dropped").alias("_dropped"))
    rows = documents.select(F.struct("*").alias("_document"), F.struct("doc_id", version(F.col("text")).alias("version")).alias("_key"))
    left = F.filter(F.split("_document.text", "\n"), lambda line, k: ~F.array_contains("_dropped", k))
    return (
        rows.join(found, F.col("_key").eqNullSafe(F.col("_id")))
        .select(F.col("_document").withField("text", F.array_join(left, "\n")).alias("_document")).select("_document.*")
    )
