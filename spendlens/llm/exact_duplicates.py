"""Exact deduplication by progressive refinement.

Texts are compared without their ASCII white space.  Most texts are told apart
cheaply: first by length, then by a hash of their opening characters.  Only the
groups that survive both have their full content hashed.

The surviving (length, opening) keys reach the second scan as a bit table of
fixed size, so no text is ever shuffled to find out whether it needs hashing.
A foreign key that falls on a set bit costs one needless hash and nothing else.

Defined results: a null text counts as empty, and empty texts equal one another.
Of equal texts the longest original stays, then the smallest id; null ids sort last.
A row that is repeated whole is a group of copies like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import materialize
from spendlens.llm import kept_rows
from spendlens.llm.text import without_white_space

OPENING_CHARS = 200


def solid_text(text: Column) -> Column:
    return without_white_space(F.coalesce(text, F.lit("")))


def _opening(solid: Column) -> list[Column]:
    return [F.length(solid).alias("length"), F.xxhash64(F.substring(solid, 1, OPENING_CHARS)).alias("opening")]


def _slot(bits: int) -> Column:
    return F.pmod(F.xxhash64("length", "opening"), F.lit(1 << bits))


def shared_openings(keys: DataFrame) -> DataFrame:
    """(length, opening) pairs that two or more texts have, looking only at shared lengths."""
    # Stored, so that Spark knows how few lengths there are and need not gather a common one in one task.
    lengths = materialize(keys.groupBy("length").count().where("count > 1").select("length"), "shared-lengths")
    return keys.join(lengths, "length", "left_semi").groupBy("length", "opening").count().where("count > 1")


def bit_table(keys: DataFrame, bits: int) -> DataFrame:
    """At most ``2 ** (bits - 6)`` rows of 64 bits, with the bit of every key set."""
    slot = _slot(bits)
    mask = F.bit_or(F.call_function("shiftleft", F.expr("1L"), (slot % 64).cast("int")))
    return keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(mask.alias("mask"))


def _full_hashes(documents: DataFrame, id_column: str, text_column: str, digests_for_all: bool, bits: int) -> DataFrame:
    """Every document, and the full hash of those that refinement can't tell apart from all others."""
    read = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    keys = materialize(read.select(*_opening(solid_text(F.col("text")))), "openings")
    table = F.broadcast(materialize(bit_table(shared_openings(keys), bits), "opening-bits"))

    solid = read.select("id", kept_rows.version(F.col("text")).alias("version"), F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                        solid_text(F.col("text")).alias("solid"))
    slot = _slot(bits)
    bit = F.call_function("shiftright", F.col("mask"), (slot % 64).cast("int")).bitwiseAND(F.lit(1))
    candidate = F.coalesce(bit == 1, F.lit(False))
    full = F.sha2("solid", 256)
    return materialize(
        solid.select("id", "version", "n_chars", "solid", *_opening(F.col("solid")))
        .withColumn("word", F.shiftright(slot, 6)).join(table, "word", "left")
        .select("id", "version", "n_chars", candidate.alias("candidate"),
                (full if digests_for_all else F.when(candidate, full)).alias("text_sha256")),
        "full-hashes",
    )


def _groups(hashed: DataFrame) -> DataFrame:
    """text_sha256, group_size and the row that stays, for texts that stand there more than once.

    Stored, so that the copies of a very common text can be joined in several tasks.
    """
    order = F.struct((-F.col("n_chars")).alias("n"), F.col("id").isNull().alias("none"), "id", "version")
    groups = hashed.where("candidate").groupBy("text_sha256").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(order).alias("keep"))
    return materialize(groups.where("group_size > 1"), "copy-groups")


def exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    digests_for_all: bool = False, bits: int = 22,
) -> DataFrame:
    """One row per document: its id, the id that stays, the group's size, whether it stays.

    ``text_sha256`` is null for texts that refinement told apart without a full
    hash, unless ``digests_for_all`` asks for it.  ``bits`` sets the size of the
    broadcast bit table, 2 ** (bits - 3) bytes: give about eight bits for each
    group of copies expected.
    """
    hashed = _full_hashes(documents, id_column, text_column, digests_for_all, bits)
    groups = _groups(hashed).select("text_sha256", "group_size", F.col("keep.id").alias("keep_id"))
    copies = hashed.where("candidate").join(groups, "text_sha256", "left")
    alone = hashed.where("NOT candidate").select("*", F.lit(None).cast("long").alias("group_size"),
                                                 F.col("id").alias("keep_id"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return copies.unionByName(alone).select(
        F.col("id").alias(id_column), keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256",
    )


def without_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", bits: int = 22) -> DataFrame:
    """The documents that stay, with all their columns."""
    hashed = _full_hashes(documents, id_column, text_column, False, bits)
    copies = hashed.where("candidate").join(_groups(hashed), "text_sha256")
    kept = F.col("id").eqNullSafe(F.col("keep.id")) & (F.col("version") == F.col("keep.version"))
    verdicts = copies.groupBy("id", "version").agg(F.count(F.lit(1)).alias("copies"), F.bool_or(kept).alias("kept"))
    return kept_rows.one_of_each(documents, materialize(verdicts, "copies"), id_column, text_column)
