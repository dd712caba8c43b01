"""Substring deduplication: remove passages that an earlier document already has.

The texts form a de Bruijn graph whose edges are windows of ``k`` words.  Every edge
is filed under its anchor, the least of the word groups inside it, so equal edges
meet, and neighbouring edges mostly share an anchor.  A run of edges with one anchor
is a piece of path:

1. An anchor that only one document has holds nothing repeated.  Such edges, most of
   a corpus, are left out while the texts are read.
2. Where every text passes an anchor by the same piece, nothing branches, and the
   piece stands for all its edges.  Pieces that differ branch; their edges are opened
   and compared one by one.  Either way an edge learns its source: the earliest
   document and place that has it.
3. Joined back to the documents, pieces that continue each other both there and in
   the source are compacted into spans.
4. A span's words are removed only if the text at its source coordinates is the same.

Anchors reach the second reading of the texts as a bit table of fixed size.  A
foreign anchor on a set bit costs the shuffle of a few edges and nothing else.

Defined results: words are split at ASCII white space and otherwise compared
unchanged.  A null text has no words, and a text of fewer than ``k`` words loses none.
Within one document nothing counts as repeated.  Rows that repeat an id are not earlier
than one another.  Rows with a null id lose no words, nor does another row on their account.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendlens.config import discard, materialize

#: Odd multipliers of the rolling hash and of its last mix.
STEP, MIX = 0x9E3779B97F4A7C15, np.uint64(0xFF51AFD7ED558CCD)

TOLD = pa.list_(pa.struct([("start", pa.int32()), ("n", pa.int32()), ("digest", pa.binary())]))
CUT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def neighbours(values: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` neighbouring values, put together from runs of 1, 2, 4, ... values."""
    n, found, done, run, width = len(values) - k + 1, None, 0, values, 1
    while width <= k:
        shift = np.uint64(pow(STEP, width, 1 << 64))
        if k & width:
            part = run[done:done + n]
            found = part if found is None else found * shift + part
            done += width
        run, width = run[:-width] * shift + run[width:], 2 * width
    found = (found ^ (found >> np.uint64(32))) * MIX
    return found ^ (found >> np.uint64(29))


def least_of(values: np.ndarray, k: int) -> np.ndarray:
    """The least of every ``k`` neighbouring values."""
    n, width = len(values) - k + 1, 1
    while 2 * width <= k:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:n], values[k - width:k - width + n])


def pieces(text: str | None, k: int, group: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's edges, where each piece of them begins, and the pieces' anchors."""
    found = words(text)
    if len(found) < k:
        return (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64))
    hashes = np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))
    anchors = least_of(neighbours(hashes, group), k - group + 1)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    return neighbours(hashes, k), starts, anchors[starts]


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def shared_anchors(texts: DataFrame, k: int, group: int) -> DataFrame:
    """Anchors that two or more documents have."""
    def read(batches):
        for batch in batches:
            anchors = [pieces(t.as_py(), k, group)[2] for t in batch.column("text")]
            rows = np.repeat(np.arange(len(anchors)), [len(a) for a in anchors])
            found = np.concatenate([np.empty(0, np.uint64), *anchors]).view(np.int64)
            yield _batch(id=batch.column("id").take(pa.array(rows)), anchor=pa.array(found))

    id_type = texts.schema["id"].dataType.simpleString()
    found = texts.select("id", "text").mapInArrow(read, f"id {id_type}, anchor long")
    return found.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b").select("anchor")


def bit_table(anchors: DataFrame, bits: int) -> np.ndarray:
    """``2 ** bits`` bits, those of the anchors set."""
    slot = F.pmod("anchor", F.lit(1 << bits))
    mask = F.bit_or(F.call_function("shiftleft", F.expr("1L"), (slot % 64).cast("int")))
    found = anchors.groupBy(F.shiftright(slot, 6).alias("place")).agg(mask.alias("mask")).toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[found["place"].to_numpy()] = found["mask"].to_numpy()
    return table.view(np.uint64)


def repeated_pieces(texts: DataFrame, k: int, group: int, table: np.ndarray) -> DataFrame:
    """(id, version, start, anchor, edges) of the pieces whose anchor is in the table."""
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def read(batches):
        table = shared.value
        last = np.uint64(64 * len(table) - 1)
        for batch in batches:
            rows, starts, anchors, sizes, edges = ([] for _ in range(5))
            for row, text in enumerate(batch.column("text")):
                all_edges, begins, anchor = pieces(text.as_py(), k, group)
                slot = anchor & last
                known = (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
                length = np.diff(begins, append=len(all_edges))
                rows.append(np.full(known.sum(), row))
                starts.append(begins[known])
                anchors.append(anchor[known])
                sizes.append(length[known])
                edges.append(all_edges[np.repeat(known, length)])
            rows = pa.array(np.concatenate(rows))
            ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
            yield _batch(
                id=batch.column("id").take(rows), version=batch.column("version").take(rows),
                start=pa.array(np.concatenate(starts).astype(np.int32)), anchor=pa.array(np.concatenate(anchors).view(np.int64)),
                edges=pa.ListArray.from_arrays(ends, np.concatenate(edges).view(np.int64)))

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(read, f"id {id_type}, version long, start int, anchor long, edges array<long>")


def sources(found: DataFrame) -> DataFrame:
    """(piece, parts): for every distinct piece, runs of edges with the source where each run first occurs.

    Edges that occur only once in all texts are left out.
    """
    place = F.struct("id", "version", "start", "edges").alias("place")
    distinct = materialize(found.groupBy("anchor", F.xxhash64("edges").alias("piece")).agg(
        F.min(place).alias("place"), F.count(F.lit(1)).alias("copies")), "path-pieces")
    branches = distinct.groupBy("anchor").agg(F.min("piece").alias("a"), F.max("piece").alias("b")).where("a != b").select("anchor")

    def part(offset, n, source):
        return F.struct(offset.alias("offset"), n.alias("n"), source.alias("source"))

    def source(start):
        return F.struct(F.col("place.id").alias("id"), F.col("place.version").alias("version"), start.alias("start"))

    whole = distinct.where("copies > 1").join(branches, "anchor", "left_anti").select(
        "piece", F.array(part(F.lit(0), F.size("place.edges"), source(F.col("place.start")))).alias("parts"))
    edges = distinct.join(branches, "anchor", "left_semi").select("piece", "copies", "place", F.posexplode("place.edges").alias("offset", "edge"))
    edges = edges.select("piece", "copies", "offset", "edge", source(F.col("place.start") + F.col("offset")).alias("source"))
    # Stored, so that Spark can split an edge that very many pieces share when it joins them.
    first = edges.groupBy("edge").agg(F.min("source").alias("source"), F.sum("copies").alias("n")).where("n > 1")
    first = materialize(first.select("edge", "source"), "edge-sources")
    opened = edges.select("piece", "offset", "edge").join(first, "edge")
    opened = opened.groupBy("piece").agg(F.collect_list(part(F.col("offset"), F.lit(1), F.col("source"))).alias("parts"))
    known = materialize(whole.unionByName(opened), "path-sources")
    discard(distinct, first)
    return known


def spans(found: DataFrame, known: DataFrame) -> DataFrame:
    """(id, version, start, n, source): runs of edges that an earlier document has in the same order."""
    at = found.select("id", "version", "start", F.xxhash64("edges").alias("piece"))
    parts = at.join(known, "piece").select("id", "version", "start", F.explode("parts").alias("part"))
    parts = parts.where("part.source.id < id").select(
        "id", "version", (F.col("start") + F.col("part.offset")).alias("start"), "part.n", "part.source")
    row = Window.partitionBy("id", "version").orderBy("start")
    before = F.lag(F.struct("source.id", "source.version", (F.col("start") + F.col("n")).alias("start"),
                            (F.col("source.start") + F.col("n")).alias("next"))).over(row)
    here = F.struct("source.id", "source.version", "start", F.col("source.start").alias("next"))
    return (
        parts.withColumn("breaks", F.when(here == before, 0).otherwise(1)).withColumn("span", F.sum("breaks").over(row))
        .groupBy("id", "version", "span").agg(F.min("start").alias("start"), F.sum("n").cast("int").alias("n"),
                                              F.min("source").alias("source")).drop("span")
    )


def _digest(found: list[bytes], start: int, n: int, k: int) -> bytes:
    """A digest of the words that ``n`` edges cover."""
    return blake2b(b" ".join(found[start:start + n + k - 1]), digest_size=16).digest()


def _listed(rows: DataFrame, *names: str) -> DataFrame:
    """The rows of each document as one array ``found``."""
    return rows.groupBy("id", "version").agg(F.collect_set(F.struct(*names)).alias("found"))


def verified(texts: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """The spans with a digest of the words that stand at their source coordinates."""
    @F.arrow_udf("array<struct<start: int, n: int, digest: binary>>")
    def told(texts: pa.Array, found: pa.Array) -> pa.Array:
        def digests(text, places):
            source = words(text)
            return [p | {"digest": _digest(source, p["start"], p["n"], k)} for p in places]

        return pa.array([digests(t.as_py(), p.as_py()) for t, p in zip(texts, found)], TOLD)

    asked = _listed(found.select("source.id", "source.version", "source.start", "n"), "start", "n")
    answers = texts.join(asked, ["id", "version"]).select("id", "version", F.explode(told("text", "found")).alias("told"))
    answers = answers.select(F.struct("id", "version", "told.start").alias("source"), "told.n", "told.digest").distinct()
    return found.join(answers, ["source", "n"]).select("id", "version", "start", "n", "digest")


def without_repeated_passages(
    documents: DataFrame, k: int = 13, group: int = 6, bits: int = 26, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by a space.

    A passage counts as repeated from ``k`` words on.  ``group`` is the number of words in an
    anchor, at most ``k``.  ``bits`` sets the size of the bit table, 2 ** (bits - 3) bytes: give
    about eight bits for each anchor that documents share.
    """
    text = F.col(text_column)
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    named = texts.where("id IS NOT NULL")
    table = bit_table(shared_anchors(named, k, group), bits)
    found = materialize(repeated_pieces(named, k, group, table), "path-edges")
    known = sources(found)
    repeats = materialize(spans(found, known), "path-spans")
    discard(found, known)
    marked = _listed(verified(named, repeats, k), "start", "n", "digest")

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, marks in zip(texts, found):
            here = words(text.as_py())
            gone = np.zeros(len(here), bool)
            for m in marks.as_py() or []:
                if _digest(here, m["start"], m["n"], k) == m["digest"]:
                    gone[m["start"]:m["start"] + m["n"] + k - 1] = True
            kept = b" ".join(here if not gone.any() else [here[i] for i in np.flatnonzero(~gone)])
            rows.append((len(here), int(gone.sum()), kept.decode("utf-8", "surrogatepass")))
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, CUT)], fields=list(CUT))

    # Else Spark would cut again for every field that is used.
    made = cut.asNondeterministic()("text", "found").alias("made")
    return texts.join(marked, ["id", "version"], "left").select("id", made).select(F.col("id").alias(id_column), "made.*")
