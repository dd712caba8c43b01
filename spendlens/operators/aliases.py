"""Proposing vendor aliases: ledger spellings that are one change away from a warehouse vendor.

A change is a word left out, a word abbreviated or a letter typed wrong.  Each
kind is an equi-join: both sides write out what the change leaves alone, so
that only names which share it meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import materialize
from spendlens.functions.text import canonical_vendor, normalize_vendor

_LETTERS = r"^\p{L}+$"


def alias_candidates(ledger: DataFrame, vendors: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each spelling with the vendor names it may stand for, and its payments.

    A spelling that is a vendor's name but for a unit code matches that vendor
    only; known aliases are left out on both sides.
    """
    known = aliases.select("alias")
    key = canonical_vendor("vendor_name")
    targets = (
        vendors.where(key != "").groupBy(key.alias("target"))
        .agg(F.min_by("vendor_name", "vendor_id").alias("canonical_name"))
        .join(known, F.col("target") == F.col("alias"), "left_anti")
    )
    # Stored, so that the ledger is read once and keys are made for each spelling, not for each payment.
    counted = materialize(ledger.groupBy("vendor_clean").agg(F.count(F.lit(1)).alias("payments")), "spellings")
    spellings = (
        counted.withColumn("key", canonical_vendor("vendor_clean")).where("key != ''")
        .join(known, F.col("vendor_clean") == F.col("alias"), "left_anti")
    )
    same = spellings.join(targets, F.col("key") == F.col("target")).where(
        normalize_vendor("canonical_name") != F.col("vendor_clean")
    )
    others = spellings.join(targets, F.col("key") == F.col("target"), "left_anti")
    pairs = one_change_apart(
        targets.select(F.lower("target").alias("target")), others.select(F.lower("key").alias("key")).distinct()
    )
    near = others.join(pairs, F.lower(others["key"]) == pairs["key"]).drop(pairs["key"]).join(
        targets.withColumnRenamed("target", "name"), F.lower("name") == F.col("target")
    )
    columns = ["vendor_clean", "canonical_name", "payments"]
    return same.select(*columns).unionByName(near.select(*columns))


def one_change_apart(targets: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct (target, key) pairs where one change turns the target into the key."""
    left_out = targets.select("target", F.explode(_each_word("target", lambda before, word, after: F.concat(before, after))).alias("words"))
    left_out = left_out.select("target", F.array_join("words", " ").alias("key")).join(keys, "key", "left_semi")

    full = targets.select("target", F.inline(_each_word("target", _gap)))
    full = full.select("target", "around", "word", F.explode(_heads(F.regexp_replace("word", r"\P{L}", ""))).alias("head"))
    short = keys.select("key", F.inline(_each_word("key", _gap))).where(F.col("word").rlike(_LETTERS))
    short = short.select("key", "around", F.col("word").alias("short"), F.substring("word", 1, 3).alias("head"))
    in_order = F.concat(F.lit("^"), F.array_join(F.split("short", ""), ".*"))
    shortened = full.join(short, ["around", "head"]).where(
        (F.col("short") != F.col("word")) & F.rlike(F.regexp_replace("word", r"\P{L}", ""), in_order)
    )

    typed = targets.select("target", F.explode(_without_a_letter("target")).alias("rest")).join(
        keys.select("key", F.explode(_without_a_letter("key")).alias("rest")), "rest"
    ).where(F.levenshtein("target", "key") == 1)
    found = [pairs.select("target", "key") for pairs in (left_out, shortened, typed)]
    return reduce(DataFrame.unionByName, found).distinct()


def _each_word(name: str, body) -> Column:
    """``body(words before, word, words after)`` for every word of a name."""
    words = F.split(name, " ")
    return F.transform(words, lambda w, i: body(F.slice(words, 1, i), w, F.slice(words, i + 2, F.size(words))))


def _gap(before: Column, word: Column, after: Column) -> Column:
    return F.struct(F.struct(before.alias("before"), after.alias("after")).alias("around"), word.alias("word"))


def _heads(letters: Column) -> Column:
    """The first letters, up to three, that an abbreviation of the word can have."""
    first, rest = F.substring(letters, 1, 1), F.split(F.substring(letters, 2, 2**31 - 1), "")
    two = F.transform(rest, lambda a: F.concat(first, a))
    three = F.transform(rest, lambda a, i: F.transform(
        F.slice(rest, i + 2, F.size(rest)), lambda b: F.concat(first, a, b)))
    return F.array_distinct(F.concat(F.array(first), two, F.flatten(three)))


def _without_a_letter(name: str) -> Column:
    """The name itself, and the name without each of its letters."""
    places = F.filter(F.sequence(F.lit(1), F.length(name)), lambda i: F.col(name).substr(i, F.lit(1)).rlike(_LETTERS))
    shorter = F.transform(places, lambda i: F.concat(
        F.col(name).substr(F.lit(1), i - 1), F.col(name).substr(i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(F.col(name)), shorter))
