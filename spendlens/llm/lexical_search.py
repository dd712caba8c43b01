"""Ranked lexical search: the best documents for each of a set of queries, by NRA.

Documents are scored with BM25 in whole numbers.  For a block of documents every
query term has a posting list, sorted by impact.  The lists are only ever read from
the top ("no random access"), a stretch at a time.  What has been read bounds each
document's score from below; what its unread lists can still add, from above.
Reading goes on until no document's interval reaches into the ranking any more
except those whose score is known exactly, so that members, ties and scores are final.

One pass over the texts counts the terms that the queries use, which also gives the
corpus statistics.  A second one over these counts ranks block by block; the best
scores of earlier blocks let later ones stop sooner.  Each task returns at most
``k`` documents a query, and Spark merges them.  Queries are taken in groups whose
terms fit the memory of a task, so neither texts nor queries have a limit.

Defined results: a term is a run of ASCII letters, digits and non-ASCII characters,
with only A to Z lower-cased.  A null text has no terms, and a document without terms
counts for no statistic.  Only scores above 0 are ranked, equal ones by ascending id.
Rows with a null id, or with the id of another row, are documents of their own; null
ids come last.  Queries that repeat an id and a text are one query; of queries with
one id and different texts, each is ranked by itself.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import materialize

#: Letters and digits become lower case, other ASCII characters a space; bytes above 127 stay.
FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
#: Entries first read from every list; each further stretch is twice as long.
STRETCH = 64


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order and with repeats."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def weight(documents: int, holders: int) -> int:
    """How much a term tells, given how many of the documents hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


class Ranking:
    """The best ``k`` entries so far: higher scores first, then smaller ids, null ids last."""

    def __init__(self, k: int):
        self.k, self.best = k, []

    @property
    def least(self) -> int:
        """What a document must score to enter."""
        return max(1, -self.best[-1][0]) if len(self.best) == self.k else 1

    def add(self, ids: list, scores: np.ndarray) -> None:
        found = [(-score, key is None, key or 0) for key, score in zip(ids, scores.tolist())]
        self.best = sorted(self.best + found)[:self.k]


def rank_block(lists: list[tuple[np.ndarray, np.ndarray]], n: int, ids: list, ranking: Ranking) -> int:
    """Rank ``n`` documents by posting lists of (document, impact), highest impact first.

    Returns how many entries were read.
    """
    lower = np.zeros(n, np.int64)
    seen = np.zeros((n, len(lists)), bool)
    ceiling = np.array([impacts[0] if len(impacts) else 0 for _, impacts in lists], np.int64)
    position, stretch, read = 0, STRETCH, 0
    while True:
        upper = lower + ceiling.sum() - seen @ ceiling
        # Whoever is among the k best lower bounds stays there, so others must reach the last of these.
        k = ranking.k
        least = max(ranking.least, int(np.partition(lower, n - k)[n - k]) if n >= k else 1)
        rivals = np.flatnonzero(upper >= least)
        if (lower[rivals] == upper[rivals]).all():
            ranking.add([ids[d] for d in rivals], lower[rivals])
            return read
        for t, (documents, impacts) in enumerate(lists):
            if ceiling[t]:
                part = slice(position, position + stretch)
                lower[documents[part]] += impacts[part]
                seen[documents[part], t] = True
                read += len(documents[part])
                ceiling[t] = impacts[position + stretch] if position + stretch < len(impacts) else 0
        position, stretch = position + stretch, stretch * 2


def _query_groups(queries: DataFrame, max_terms: int) -> Iterator[list[tuple]]:
    """The queries as (id, text's term counts), in groups of about ``max_terms`` terms."""
    group, size = [], 0
    for key, text in queries.distinct().toLocalIterator():
        counts = Counter(terms(text))
        if group and size + len(counts) > max_terms:
            yield group
            group, size = [], 0
        group.append((key, counts))
        size += len(counts)
    if group:
        yield group


def term_counts(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(id, length, terms, counts) of every document that has a term; only numbered terms are listed."""
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def count(batches):
        number_of = shared.value.get
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                numbered = np.fromiter((x for x in map(number_of, words) if x is not None), np.int32)
                which, times = np.unique(numbered, return_counts=True)
                lengths.append(len(words))
                found.append(which)
                counts.append(times.astype(np.int32))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *x])) for x in (found, counts)]
            rows = pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists],
                                              names=["id", "length", "terms", "counts"])
            yield rows.filter(pa.array(np.array(lengths, np.int64) > 0))

    id_type = documents.schema[0].dataType.simpleString()
    return documents.mapInArrow(count, f"id {id_type}, length long, terms array<int>, counts array<int>")


def _search_group(documents: DataFrame, group: list[tuple], k: int, id_type: str) -> DataFrame:
    numbers = {term: i for i, term in enumerate(sorted({t for _, counts in group for t in counts}))}
    counted = materialize(term_counts(documents, numbers), "term-counts")
    total, length = counted.agg(F.count(F.lit(1)), F.sum("length")).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(len(numbers), np.int64)
    for term, n in zip(*(c.to_pylist() for c in holders.columns)):
        weights[term] = weight(total, n)
    asked = [([numbers[t] for t in counts], list(counts.values())) for _, counts in group]
    shared = documents.sparkSession.sparkContext.broadcast((asked, weights))

    def rank(batches):
        asked, weights = shared.value
        rankings = [Ranking(k) for _ in asked]
        for batch in batches:
            n, ids = len(batch), batch.column(0).to_pylist()
            lengths = batch.column(1).to_numpy()
            found, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
            document = np.repeat(np.arange(n), np.diff(batch.column(2).offsets.to_numpy()))
            norm = 25 + (75 * lengths * total) // length
            impact = weights[found] * ((1_000_000_000 * times) // (1000 * times + 8 * norm[document]))
            order = np.lexsort((-impact, found))
            found, document, impact = found[order], document[order], impact[order]
            bounds = np.searchsorted(found, np.arange(len(weights) + 1))
            for (wanted, repeats), ranking in zip(asked, rankings):
                lists = [(document[bounds[t]:bounds[t + 1]], impact[bounds[t]:bounds[t + 1]] * r)
                         for t, r in zip(wanted, repeats) if bounds[t] < bounds[t + 1]]
                if lists:
                    rank_block(lists, n, ids, ranking)
        rows = [(q, None if none else key, -score) for q, r in enumerate(rankings) for score, none, key in r.best]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), batch_type, pa.int64()))], names=["query", "id", "score"])

    batch_type = counted.select("id").limit(0).toArrow().schema[0].type
    best = counted.mapInArrow(rank, f"query int, id {id_type}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(
    documents: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
    query_id_column: str = "item_id", query_text_column: str = "text", max_terms: int = 200_000,
) -> DataFrame:
    """The ``k`` best documents for each query: query id, rank from 1, document id, score."""
    spark = documents.sparkSession
    read = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = read.schema["id"].dataType.simpleString()
    asked = queries.select(F.col(query_id_column).alias("id"), F.col(query_text_column).alias("text"))
    schema = f"query int, query_id {asked.schema['id'].dataType.simpleString()}"
    results = []
    for group in _query_groups(asked, max_terms):
        names = spark.createDataFrame([(q, key) for q, (key, _) in enumerate(group)], schema)
        results.append(_search_group(read, group, k, id_type).join(F.broadcast(names), "query"))
    if not results:
        empty = spark.createDataFrame([], f"{schema}, rank int, id {id_type}, score long")
        results.append(empty)
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select(F.col("query_id").alias(query_id_column), "rank", F.col("id").alias(id_column), "score")
