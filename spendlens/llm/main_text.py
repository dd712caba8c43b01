"""Main text of web pages, by a recurrent labeller of text blocks.

A page is read as the sequence of its text blocks.  Each block becomes a vector
of its tag path and its words, both hashed, with its length and share of links.
A bidirectional LSTM, written in NumPy, reads the whole sequence both ways and
labels every block as article or furniture with the whole page in view.

The labeller is fitted once per run, on a bounded number of practice pages made
from the words of at most ``max_pages`` real ones; its weights are a few
thousand numbers and go to every executor.

Defined results: a null page, or one without an article, has an empty text.
"""

from __future__ import annotations

import random
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.page_blocks import PATH_SLOTS, Block, page_blocks, path_slot
from spendlens.llm.page_layouts import practice_page

WORD_SLOTS, HIDDEN = 32, 12
INPUTS = PATH_SLOTS + WORD_SLOTS + 3
#: Blocks labelled at once, padding included, unless one page has more.
BATCH_BLOCKS = 8192


@lru_cache(1 << 16)
def _word_slot(word: str) -> int:
    return crc32(word.encode("utf-8", "surrogatepass")) % WORD_SLOTS


def block_vectors(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for row, block in zip(out, blocks):
        marks = np.frombuffer(block.path.marks.to_bytes(PATH_SLOTS // 8, "little"), np.uint8)
        row[:PATH_SLOTS] = np.unpackbits(marks, bitorder="little")
        row[path_slot(f"leaf {block.path.last}")] = 1
        words = block.text.split(" ")
        slots = np.fromiter(map(_word_slot, words), np.int64, len(words))
        row[PATH_SLOTS:-3] = np.bincount(slots, minlength=WORD_SLOTS) / len(words)
        row[-3:] = np.log1p(len(words)) / 5, block.linked, 1
    return out


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Time-major inputs, and which of them are real."""
    longest = max(map(len, pages))
    x, real = np.zeros((longest, len(pages), INPUTS), np.float32), np.zeros((longest, len(pages), 1), np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], real[: len(page), k] = page, 1
    return x, real


class BlockLabeller:
    """A bidirectional LSTM with one logistic output per block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.p = {"out": rng.normal(0, 0.3, (2 * HIDDEN, 1)), "bias": np.zeros((1, 1))}
        for way in "fb":
            self.p[f"{way}x"] = rng.normal(0, 0.15, (INPUTS, 4 * HIDDEN))
            self.p[f"{way}h"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _read(self, way, x, real, learning=False):
        """Hidden states of one direction and, for learning, what backpropagation needs."""
        wh, steps = self.p[f"{way}h"], []
        given = x @ self.p[f"{way}x"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            gates = given[t] + h @ wh
            i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            c_next = (f * c + i * g) * real[t]
            squashed = np.tanh(c_next)
            if learning:
                steps.append((t, h, c, i, f, o, g, squashed))
            h, c = o * squashed * real[t], c_next
            states[t] = h
        return states, steps

    def _learn_way(self, way, x, real, steps, d_states, grads):
        wh, d_given = self.p[f"{way}h"], np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t, h, c, i, f, o, g, squashed in reversed(steps):
            dh = (dh + d_states[t]) * real[t]
            dc = (dc + dh * o * (1 - squashed ** 2)) * real[t]
            d = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], 1)
            d_given[t] = d
            grads[f"{way}h"] += h.T @ d
            dh, dc = d @ wh.T, dc * f
        grads[f"{way}x"] = np.tensordot(x, d_given, ((0, 1), (0, 1)))

    def gradients(self, x, real, labels):
        """Loss and its gradients over one padded batch."""
        ways = {w: self._read(w, x, real, learning=True) for w in "fb"}
        both = np.concatenate([ways["f"][0], ways["b"][0]], 2)
        chance = _sigmoid(both @ self.p["out"] + self.p["bias"])
        loss = -float((real * np.log(np.where(labels > 0, chance, 1 - chance) + 1e-9)).sum() / real.sum())
        d = (chance - labels) * real / real.sum()
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        grads["out"], grads["bias"] = np.tensordot(both, d, ((0, 1), (0, 1))), d.sum((0, 1))[None]
        d_both = d @ self.p["out"].T
        for w, part in (("f", d_both[..., :HIDDEN]), ("b", d_both[..., HIDDEN:])):
            self._learn_way(w, x, real, ways[w][1], part, grads)
        return loss, grads

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], passes: int = 6, batch: int = 32, rate: float = 0.01, seed: int = 1):
        """Adam over batches of pages of similar length."""
        pages = sorted(pages, key=lambda p: len(p[1]))
        batches = [pages[k:k + batch] for k in range(0, len(pages), batch)]
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step = 0
        rng = random.Random(seed)
        for _ in range(passes):
            rng.shuffle(batches)
            for some in batches:
                x, real = _pad([v for v, _ in some])
                labels = np.zeros_like(real)
                for k, (_, y) in enumerate(some):
                    labels[: len(y), k, 0] = y
                _, grads = self.gradients(x, real, labels)
                step += 1
                for k, g in grads.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.p[k] -= (rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the article."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k, p in enumerate(pages) if len(p)), key=lambda k: len(pages[k]))
        while order:
            n = max(1, min(len(order), BATCH_BLOCKS // len(pages[order[-1]])))
            some, order = order[-n:], order[:-n]
            x, real = _pad([pages[k] for k in some])
            both = np.concatenate([self._read(w, x, real)[0] for w in "fb"], 2)
            article = (both @ self.p["out"] + self.p["bias"])[..., 0] > 0
            for column, k in enumerate(some):
                out[k] = article[: len(pages[k]), column]
        return out


def _some_words(html: Column, most: int = 2_000) -> Column:
    """Up to about ``most`` words of a page, evenly spread."""

    @F.arrow_udf("array<string>")
    def of(pages: pa.Array) -> pa.Array:
        found = ([w for b in page_blocks(p.as_py()) for w in b.text.split(" ")] for p in pages)
        return pa.array([words[::len(words) // most + 1] for words in found], pa.list_(pa.string()))

    return of(html)


def fit_labeller(pages: DataFrame, max_pages: int = 100, practice: int = 1200, seed: int = 1) -> BlockLabeller:
    """Fit on practice pages with the words of at most ``max_pages`` pages."""
    sample = pages.where("html IS NOT NULL").select("page_id", "html").orderBy(F.xxhash64("page_id"), "page_id", F.xxhash64("html"))
    words = [w for r in sample.limit(max_pages).select(_some_words(F.col("html")).alias("words")).collect() for w in r["words"]] or ["word"]
    rng = random.Random(seed)
    made = [practice_page(rng, words) for _ in range(practice)]
    return BlockLabeller(seed).fit([(block_vectors([b for b, _ in p]), np.array([y for _, y in p])) for p in made])


def main_text(pages: DataFrame, max_pages: int = 100) -> DataFrame:
    """page_id, url, the article's text with its blocks two line feeds apart, and its length."""
    labeller = pages.sparkSession.sparkContext.broadcast(fit_labeller(pages, max_pages))

    @F.arrow_udf("string")
    def article(html: pa.Array) -> pa.Array:
        texts = []
        for k in range(0, len(html), 256):
            blocks = [page_blocks(h.as_py()) for h in html[k:k + 256]]
            for found, chosen in zip(blocks, labeller.value.label([block_vectors(b) for b in blocks])):
                texts.append("\n\n".join(b.text for b, yes in zip(found, chosen) if yes))
        return pa.array(texts, pa.string())

    return pages.select("page_id", "url", article("html").alias("text")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
