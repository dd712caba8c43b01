"""Near-duplicate detection by SimHash and a self-join of the fingerprints' binary trie.

A fingerprint has a bit set where more than half of the text's shingle hashes
have it set.  To find fingerprints within a few bits of each other, the trie of
all fingerprints is walked against itself: a pair of nodes carries the number
of bits in which their paths differ and is dropped once that exceeds the
allowance.  Spark walks the upper levels, dealing every fingerprint to the node
pairs it can still take part in; each task then walks one node pair to the
leaves with NumPy, a bounded number of pairs at a time.  Node pairs with too
many fingerprints are opened further before they are dealt out.

Equal fingerprints are joined once, whatever their number, and each task
returns a spanning forest of its links, not the links themselves.

Defined results: ASCII letters are lower-cased and words are split at ASCII
white space; a text of fewer words than a shingle is one shingle; a text
without words, or a null one, has fingerprint zero, which links like any other.
Documents with a null id are grouped too, but never name a group.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendlens.config import materialize
from spendlens.llm import kept_rows
from spendlens.llm.components import connected_components

SEED = 42
#: Shingle hashes whose bits are counted at once, node pairs opened at once, and
#: the largest product of two nodes' sizes that is compared directly.
HASH_BLOCK, PAIR_BLOCK, DIRECT = 1 << 15, 1 << 17, 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text, as an unsigned integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for k in range(0, n, HASH_BLOCK):
        octets = hashes[k:k + HASH_BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The SimHash as a signed long."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return of(text)


class Forest:
    """Sets of the positions 0..n-1, each named by its smallest member."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            open_ = x != y
            if not open_.any():
                return
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def _direct(values, nodes, max_bits, forest):
    """Compare all leaves under small node pairs."""
    a0, a1, b0, b1 = nodes[:4]
    wide = b1 - b0
    count = (a1 - a0) * wide
    pair = np.repeat(np.arange(len(a0)), count)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
    a, b = a0[pair] + k // wide[pair], b0[pair] + k % wide[pair]
    near = np.bitwise_count(values[a] ^ values[b]) <= max_bits
    forest.join(a[near], b[near])


def _halve(values, start, end, depth):
    """Where the node's second child begins."""
    first = values[np.minimum(start, len(values) - 1)]
    bit = np.uint64(1) << np.uint64(63 - depth)
    cut = np.searchsorted(values, (first & ~(bit | (bit - np.uint64(1)))) | bit)
    return np.clip(cut, start, end)


def link_node_pair(values: np.ndarray, low: tuple, high: tuple, depth: int, differing: int, max_bits: int) -> np.ndarray:
    """Walk two trie nodes, given as ranges of the sorted ``values``, down to their links.

    Returns for each position the smallest position it is linked to, directly or not.
    """
    forest = Forest(len(values))
    first = tuple(np.array([x]) for x in (*low, *high, differing))
    todo = [(depth, first)]
    while todo:
        depth, nodes = todo.pop()
        if len(nodes[0]) > PAIR_BLOCK:
            todo += [(depth, tuple(x[k:k + PAIR_BLOCK] for x in nodes)) for k in range(0, len(nodes[0]), PAIR_BLOCK)]
            continue
        size = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
        small = (size <= DIRECT) | (depth > 63)
        _direct(values, tuple(x[small & (size > 0)] for x in nodes), max_bits, forest)
        a0, a1, b0, b1, bits = (x[~small] for x in nodes)
        if not len(a0):
            continue
        am, bm = _halve(values, a0, a1, depth), _halve(values, b0, b1, depth)
        crossed, other = bits < max_bits, a0 != b0  # a node against itself crosses its children once
        turned = crossed & other
        parts = [
            (a0, am, b0, bm, bits), (am, a1, bm, b1, bits),
            tuple(x[crossed] for x in (a0, am, bm, b1, bits + 1)),
            tuple(x[turned] for x in (am, a1, b0, bm, bits + 1)),
        ]
        joined = tuple(np.concatenate(x) for x in zip(*parts))
        alive = (joined[1] > joined[0]) & (joined[3] > joined[2])
        if alive.any():
            todo.append((depth + 1, tuple(x[alive] for x in joined)))
    return forest.root


def _node(depth: Column, value: str = "value") -> Column:
    """The path of a fingerprint's trie node at a depth; depth 0 is the root."""
    return F.when(depth == 0, F.lit(0)).otherwise(
        F.call_function("shiftrightunsigned", F.col(value), (64 - depth).cast("int"))
    )


def deal(rows: DataFrame, bits: int, max_bits: int) -> DataFrame:
    """Open the node pairs (low, high) of ``rows`` by ``bits`` levels.

    Each fingerprint goes to every pair of child nodes that holds its own node
    and differs in no more than ``max_bits`` bits so far.
    """
    masks = F.filter(F.sequence(F.lit(0), F.lit((1 << bits) - 1)), lambda m: F.bit_count(m) <= max_bits)
    own = _node(F.col("depth") + bits)
    partner = F.when(_node(F.col("depth")) == F.col("low"), F.col("high")).otherwise(F.col("low"))
    below = F.shiftleft(partner, bits) + F.pmod(own, F.lit(1 << bits))
    return (
        rows.select("value", (F.col("depth") + bits).alias("depth"), own.alias("own"), below.alias("below"),
                    F.explode(masks).alias("mask"))
        .select("value", "depth", "own", F.col("below").bitwiseXOR(F.col("mask")).alias("other"))
        .where(F.bit_count(F.col("own").bitwiseXOR(F.col("other"))) <= max_bits)
        .select("value", "depth", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def near_links(values: DataFrame, max_bits: int, task_rows: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all distinct ``value``s within ``max_bits`` bits of each other."""
    count = values.count()
    first = min(20, max(1, math.ceil(math.log2(max(1, count) / task_rows)) + 1))
    zero = F.lit(0)
    todo = deal(values.select("value", zero.alias("depth"), zero.cast("long").alias("low"), zero.cast("long").alias("high")),
                first, max_bits)
    pair, done, depth = ["depth", "low", "high"], None, first
    while True:
        crowded = todo.groupBy(*pair).count().where(F.col("count") > 4 * task_rows).select(*pair)
        crowded = materialize(crowded, "crowded-nodes")
        if depth + 4 > 60 or crowded.isEmpty():
            break
        ready = todo.join(crowded, pair, "left_anti")
        done = ready if done is None else done.unionByName(ready)
        todo = materialize(deal(todo.join(crowded, pair, "left_semi"), 4, max_bits), "opened-nodes")
        depth += 4
    todo = todo if done is None else done.unionByName(todo)

    def link(key, frame):
        depth, low, high = (int(k.as_py()) for k in key)
        values = np.sort(frame["value"].to_numpy().view(np.uint64))
        own = values >> np.uint64(64 - depth)
        ranges = [tuple(int(x) for x in np.searchsorted(own, [n, n + 1])) for n in (low, high)]
        root = link_node_pair(values, *ranges, depth, (low ^ high).bit_count(), max_bits)
        linked = root != np.arange(len(root))
        signed = values.view(np.int64)
        return pa.table({"a": signed[linked], "b": signed[root[linked]]})

    return todo.groupBy(*pair).applyInArrow(link, "a long, b long")


def _grouped(documents: DataFrame, shingle: int, max_bits: int, id_column: str, text_column: str) -> DataFrame:
    """id, version and fingerprint of every document, with the first document of its group."""
    text = F.col(text_column)
    hashed = materialize(
        documents.select(F.col(id_column).alias("id"), kept_rows.version(text).alias("version"), fingerprints(text, shingle).alias("value")),
        "simhash",
    )
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "version")).alias("first")
    distinct = materialize(hashed.groupBy("value").agg(first), "simhash-values")
    groups = materialize(connected_components(near_links(distinct.select("value"), max_bits)), "simhash-groups")
    named = distinct.join(groups.withColumnRenamed("node", "value"), "value", "left")
    grouped = named.where("component IS NOT NULL")
    names = grouped.groupBy("component").agg(F.min("first").alias("first"))
    labels = grouped.select("value", "component").join(names, "component").select("value", "first").unionByName(
        named.where("component IS NULL").select("value", "first")
    )
    return hashed.join(labels, "value")


def near_duplicates(
    documents: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: id, fingerprint, and the smallest id it is linked to, directly or not."""
    return _grouped(documents, shingle, max_bits, id_column, text_column).select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def one_of_each(
    documents: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays."""
    grouped = _grouped(documents, shingle, max_bits, id_column, text_column)
    kept = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
    verdicts = grouped.groupBy("id", "version").agg(F.count(F.lit(1)).alias("copies"), F.bool_or(kept).alias("kept"))
    verdicts = materialize(verdicts.where("NOT kept OR copies > 1"), "near-copies")
    return kept_rows.one_of_each(documents, verdicts, id_column, text_column)
