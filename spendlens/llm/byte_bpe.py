"""Byte-level BPE: encode texts to token ids and decode them again.

A text is split at added tokens, then into words, and each word's bytes are
merged by rank.  Pending merges wait in a priority queue over a doubly linked
list of symbols; an entry whose symbols have meanwhile been merged into others
is stale and skipped.  Merging a word of n bytes so takes O(n log n) steps.
Decoding concatenates the vocabulary's strings.

The vocabulary comes from a tokenizer file, whose content is sent to the
executors; they need no copy of the file.

Defined results: a null text encodes as an empty one, null ids decode to an
empty text, and bytes that are not UTF-8 decode to the replacement character.
"""

from __future__ import annotations

import heapq
import json
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies split text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words whose ids each worker remembers.
REMEMBERED = 1 << 18
#: Marks a symbol that has become part of the one before it; no pair with it has a rank.
GONE = (1 << 31) - 1


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class ByteBpe:
    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model, added = spec["model"], spec.get("added_tokens") or []
        if model["type"] != "BPE" or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only byte-level BPE with plain added tokens is supported")
        characters = byte_characters()
        ids = model["vocab"]
        self.byte_ids = [ids[c] for c in characters]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        byte_of = {c: b for b, c in enumerate(characters)}
        self.strings = {i: bytes(byte_of[c] for c in t) for t, i in ids.items()}
        self.added = {t["content"]: t["id"] for t in added}
        self.strings |= {i: t.encode() for t, i in self.added.items()}
        by_length = sorted(self.added, key=len, reverse=True)
        self.split = regex.compile(f"({'|'.join(map(regex.escape, by_length))})").split if by_length else lambda t: [t]
        self.word = lru_cache(REMEMBERED)(lambda word: array("i", self.merge(word.encode())).tobytes())

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        ids = [self.byte_ids[b] for b in word]
        n, rank_of = len(ids), self.ranks.get
        before, after = list(range(-1, n)), list(range(1, n + 1))
        # An entry is rank * n + position; it is stale if the pair at that position now has another rank.
        queue = [r * n + k for k in range(n - 1) if (r := rank_of(ids[k] << 32 | ids[k + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, k = divmod(heapq.heappop(queue), n)
            right = after[k]
            if right == n or rank_of(ids[k] << 32 | ids[right]) != rank:
                continue
            ids[k], ids[right] = self.merged[rank], GONE
            after[k] = right = after[right]
            before[right] = k
            if right < n and (r := rank_of(ids[k] << 32 | ids[right])) is not None:
                heapq.heappush(queue, r * n + k)
            if (left := before[k]) >= 0 and (r := rank_of(ids[left] << 32 | ids[k])) is not None:
                heapq.heappush(queue, r * n + left)
        return [i for i in ids if i != GONE]

    def encode(self, text: str) -> bytes:
        """The text's ids as packed 32-bit integers."""
        out = []
        for k, part in enumerate(self.split(text)):
            out += [np.int32(self.added[part]).tobytes()] if k % 2 else map(self.word, WORD.findall(part))
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(2)
def codec(tokenizer: str) -> ByteBpe:
    """One codec for each worker process and tokenizer."""
    return ByteBpe(tokenizer)


def read_tokenizer(spark: SparkSession, path: str):
    """A tokenizer file's content, ready to be used by tasks.  Vocabularies are a few megabytes."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoded(text: Column, tokenizer) -> Column:
    """The text's token ids, as an array of integers."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        bpe = codec(tokenizer.value)
        packed = [bpe.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), np.int32))

    # Else Spark would encode again for every use of the column.
    return ids.asNondeterministic()(text)


def decoded(ids: Column, tokenizer) -> Column:
    """The text that an array of token ids stands for."""

    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        bpe = codec(tokenizer.value)
        return pa.array([bpe.decode(a.values.to_numpy().tolist() if a.is_valid else []) for a in arrays], pa.string())

    return texts(ids)


def round_trip(documents, tokenizer_path: str):
    """Encode every text and decode it again: token count and digests of both sides, one row per document."""
    tokenizer = read_tokenizer(documents.sparkSession, tokenizer_path)
    tokens = documents.select("doc_id", encoded(F.col("text"), tokenizer).alias("ids"))
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), tokenizer), 256).alias("decoded_sha256"),
    )
