"""From raw documents to token ids: filter, deduplicate twice, mix, encode.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
``run`` stores every stage's result in the shared work folder before the next
one reads it, so that a stage is never computed twice.

Documents without text or with too few words are rejected by the first stage; later
stages, used alone, treat a null text as empty: of all empty texts one stays, and it
has no tokens.  A row that stands twice counts as a copy; ids may be null or repeat.
Further columns pass through whatever their names, except that the last stage returns
only its own.  An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import materialize
from spendlens.llm import byte_bpe, exact_duplicates, jobs, mixing, quality_rules, simhash


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents by rules learned from the labelled ones."""
    rules = quality_rules.learn_from_documents(docs, jobs.table(spark, data_dir, "labels"))
    return quality_rules.keep_good(docs, rules)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_duplicates.without_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near copies."""
    return simhash.one_of_each(docs, shingle=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Read sources as often as the target mix asks; a document read twice is there twice."""
    return mixing.mixed_documents(docs, jobs.MIX_LEVELS, jobs.MIX_WEIGHTS, jobs.MIX_SHARE, jobs.MIX_EPOCHS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training data: each document's token ids."""
    tokenizer = byte_bpe.read_tokenizer(spark, jobs.tokenizer_path())
    tokens = docs.select("doc_id", "lang", "source", byte_bpe.encoded(F.col("text"), tokenizer).alias("ids"))
    return tokens.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", filter_quality),
    ("exact dedup", drop_copies),
    ("near dedup", drop_similar),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the documents of ``data_dir``."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
