"""Corpus jobs over a data folder that holds ``documents``, ``pages`` and ``labels``."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import run_dir
from spendlens.llm import (
    byte_bpe, exact_duplicates, fill_in_middle, lexical_search, main_text, mixing, quality_classifier, quality_rules,
    repeated_passages, simhash, similar_lines, warc,
)

#: The mix: sources are grouped five to a collection, then split by language.
MIX_LEVELS = {
    "collection": "concat('c', cast(floor(try_cast(regexp_extract(source, '([0-9]+)$', 1) AS int) / 5) AS string))",
    "lang": "lang",
    "source": "source",
}
MIX_WEIGHTS = {("c0",): 4.0, ("c1",): 2.0, ("c2",): 2.0, **{(f"c{k}", "en"): 3.0 for k in range(4)}, ("c0", "en", "src0"): 4.0}
MIX_SHARE, MIX_EPOCHS = 0.8, 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level vocabulary, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the target mix reads each document."""
    return mixing.choose_documents(table(spark, data_dir, "documents"), MIX_LEVELS, MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text.main_text(table(spark, data_dir, "pages"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC, one gzip member per record, and list the records read back."""
    folder = run_dir(spark, "warc")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    whole = warc.write_archives(table(spark, data_dir, "pages"), f"{folder}/whole", date)
    return warc.page_records(warc.read_records(warc.normalise(whole, f"{folder}/records")))


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the lines that repeat an earlier one up to one character."""
    return similar_lines.repeated_lines(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and the verdict of the learned decision list."""
    return quality_rules.judge_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are the same text, white space aside, and which of them stays."""
    return exact_duplicates.exact_duplicates(table(spark, data_dir, "documents"), digests_for_all=True).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word SimHashes differ by at most two bits."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones outside the held-out fold."""
    return quality_classifier.classify(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    return byte_bpe.round_trip(table(spark, data_dir, "documents"), tokenizer_path())


def passage_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of an earlier one, with a digest of the others."""
    cut = repeated_passages.without_repeated_passages(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def middle_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged to fill in its middle, with digests of the result and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
