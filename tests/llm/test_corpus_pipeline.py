import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, data)
        assert out.columns == docs.columns and out.schema == docs.schema, name
        assert 0 < out.count() <= before
    rows = corpus_pipeline.run(spark, data)
    assert rows.columns == ["doc_id", "lang", "source", "n_tokens", "ids"]
    assert rows.where("n_tokens != size(ids) OR n_tokens = 0").count() == 0 and rows.count() > 0


def test_odd_rows_in_every_stage(spark):
    """Nulls, empty, long and repeated texts, rows that stand twice, and columns named like the stages' own."""
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    given = spark.read.parquet(f"{data}/documents.parquet").limit(40)
    words = " ".join(f"word{i}" for i in range(80))
    # Made-up documents for the test.
    odd = [(None, None, None, None), (-1, None, "en", "src0"), (-2, "", None, "src1"), (-3, words, "en", None), (-3, words, "en", None),
           (-4, words + "\n", "en", "src0"), (-5, words + " more", "en", "src0"), (None, words[::-1], "xx", "?"), (-6, "long text " * 60_000, "en", "src1")]
    docs = given.select("doc_id", "text", "lang", "source").unionByName(
        spark.createDataFrame(odd, "doc_id long, text string, lang string, source string"))
    for name in ("kept", "fingerprint", "sha", "n_words", "weight", "copies", "label"):
        docs = docs.withColumn(name, F.lit("odd"))
    docs = docs.cache()
    ids = Counter(r[0] for r in docs.select("doc_id").collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, data)
        assert out.columns == docs.columns, name
        rows = out.select("doc_id", "text", "label").collect()
        assert all(r["label"] == "odd" for r in rows), name
        left = Counter(r["doc_id"] for r in rows)
        assert left.keys() <= ids.keys(), name
        if name == "quality rules":
            assert not any((r["text"] or "").strip() == "" for r in rows) and left[-6] == 0 and left <= ids
        if name == "exact dedup":  # of the three equal texts the longest stays, and one of the empty ones
            assert left[-3] == 0 and left[-4] == 1 and sum(not r["text"] for r in rows) == 1
        if name == "near dedup":
            assert sum(not r["text"] for r in rows) == 1 and left[-3] <= 1
        assert stage(spark, docs.limit(0), data).count() == 0, name
    last = corpus_pipeline.encode(spark, docs, data)
    found = [(r["doc_id"], r["n_tokens"]) for r in last.select("doc_id", "n_tokens").collect()]
    assert Counter(i for i, _ in found) == ids and dict(found)[-1] == dict(found)[-2] == 0 and dict(found)[-6] > 60_000
    assert corpus_pipeline.encode(spark, docs.limit(0), data).count() == 0
