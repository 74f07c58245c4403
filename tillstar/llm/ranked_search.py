"""Rank all documents for each query by weighted term impacts, skipping those that can't win.

A document is a vector with one coordinate for each query term it holds: the term's weight
times its impact there.  A query's score is the sum of its terms' coordinates.  The vectors are
ordered by length and read in buckets.  With the score that a query's last wanted place has
reached so far,

* a bucket is skipped if even a vector of its greatest length, pointing where the query does,
  would fall short (the Cauchy-Schwarz inequality);
* inside a bucket, terms whose greatest coordinates together fall short can't make a winner
  alone, so only documents with another of the query's terms are looked at, and of these only
  those that the remaining terms could still lift high enough;
* the survivors get their exact score in integers.

The longest vectors are ranked first, and every task starts from the scores that they reach.
Queries are taken in blocks, so that what tasks need to know of them is bounded.

Terms are runs of digits, letters and characters beyond ASCII, with A-Z in lower case.  Defined
cases: a NULL text has no terms, and a query or document without terms is in no ranking; equal
scores go by ascending ``doc_id``, NULL last; repeated documents take a rank each; a repeated
query is ranked once; empty tables give no ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.sources.storage import store_and_read

QUERY_BLOCK = 5000
BUCKET = 4096
LONGEST = 8192  # vectors that are ranked first
_SEPARATE = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_TERMS = "doc_id long, n long, terms array<int>, times array<int>"
_RANKED = "query int, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_SEPARATE).split()


def _counter(vocabulary: dict[bytes, int]):
    """Per document the number of its terms, and the query terms it holds with their occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for text in batch.column("text"):
                found = terms_of(text.as_py())
                known = [k for k in map(vocabulary.get, found) if k is not None]
                own, n = np.unique(np.array(known, np.int64), return_counts=True)
                sizes.append(len(found))
                terms.append(own)
                times.append(n)
            ends = pa.array(np.cumsum([len(t) for t in terms]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 *[pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c), pa.int32())) for c in (terms, times)]],
                names=["doc_id", "n", "terms", "times"])
    return run


class _Best:
    """The best documents of one query so far."""

    def __init__(self, places: int, least: int):
        self.places, self.least = places, least
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        first = np.lexsort((ids, -scores))[:self.places]
        self.scores, self.ids = scores[first], ids[first]
        if len(first) == self.places:
            self.least = max(self.least, int(self.scores[-1]))


def _rank_bucket(best: list[_Best], queries: list[np.ndarray], ids: np.ndarray, owner: np.ndarray,
                 terms: np.ndarray, values: np.ndarray) -> None:
    """Offer the vectors of a bucket to all queries; coordinate k is ``values[k]`` at ``terms[k]`` of ``owner[k]``."""
    longest = np.sqrt(np.bincount(owner, values.astype(float) ** 2, len(ids)).max())
    order = np.argsort(terms, kind="stable")
    owner, terms, values = owner[order], terms[order], values[order]
    present, starts = np.unique(terms, return_index=True)
    greatest, stops = np.maximum.reduceat(values, starts), np.append(starts[1:], len(terms))
    for query, wanted in zip(best, queries):
        if longest * len(wanted) ** 0.5 * (1 + 1e-9) < query.least:
            continue
        at = np.searchsorted(present, wanted)
        at = at[present[np.minimum(at, len(present) - 1)] == wanted]
        at = at[np.argsort(-greatest[at])]
        left = np.append(np.cumsum(greatest[at][::-1])[::-1], 0)  # what a term and those after it can add
        needed = int((left >= max(query.least, 1)).sum())
        scores = np.zeros(len(ids), np.int64)
        for k in at[:needed]:
            scores[owner[starts[k]:stops[k]]] += values[starts[k]:stops[k]]
        chosen = (scores > 0) & (scores + left[needed] >= query.least) if needed else None
        if needed and chosen.any():
            for k in at[needed:]:
                scores[owner[starts[k]:stops[k]]] += values[starts[k]:stops[k]]
            chosen &= scores >= query.least
            query.add(scores[chosen], ids[chosen])


def _ranker(queries: list[np.ndarray], places: int, least: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(places, least.get(k, 0)) for k in range(len(queries))]
        for batch in batches:
            for start in range(0, len(batch), BUCKET):
                part = batch.slice(start, BUCKET)
                sizes = part.column("terms").value_lengths().to_numpy()
                if sizes.any():
                    _rank_bucket(best, queries, part.column("doc_id").to_numpy(), np.repeat(np.arange(len(part)), sizes),
                                 part.column("terms").flatten().to_numpy(), part.column("values").flatten().to_numpy())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best]), pa.int32()),
             *[pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for c in ([b.ids for b in best], [b.scores for b in best])]],
            names=["query", "doc_id", "score"])
    return run


def _weigher(weights: np.ndarray, documents: int, words: int):
    """Turn occurrences into coordinates, in integers, and add the length of each vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            sizes = batch.column("terms").value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(batch)), sizes)
            damping = 100 - 50 + 50 * batch.column("n").to_numpy() * documents // words
            values = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * damping[owner]))
            length = np.sqrt(np.bincount(owner, values.astype(float) ** 2, len(batch)))
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(length), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(values, pa.int64()))], names=["doc_id", "length", "terms", "values"])
    return run


def _rank_block(documents: DataFrame, texts: list[str | None], places: int) -> DataFrame:
    """``query, doc_id, score, rank``; a query is its position in ``texts``."""
    vocabulary: dict[bytes, int] = {}
    queries = [np.unique(np.array([vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(text)], np.int64))
               for text in texts]
    counted = store_and_read(documents.mapInArrow(_counter(vocabulary), _TERMS), "search-terms")
    with_terms, words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)  # documents that hold each term
    found = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    held[found["term"].to_numpy()] = found["count"].to_numpy()
    weights = np.array([floor(1000 * log((2 * with_terms + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    vectors = store_and_read(
        counted.filter(F.size("terms") > 0)
        .mapInArrow(_weigher(weights, with_terms, words), "doc_id long, length double, terms array<int>, values array<long>")
        .repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length")), "search-vectors")
    share = min(1.0, LONGEST / max(with_terms, 1))
    long_enough = vectors.agg(F.percentile_approx("length", 1 - share)).first()[0] or 0.0
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")

    def ranked(rows: DataFrame, least: dict[int, int]) -> DataFrame:
        return (rows.mapInArrow(_ranker(queries, places, least), _RANKED)
                .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= places))

    least = dict(ranked(vectors.filter(F.col("length") >= long_enough), {}).filter(F.col("rank") == places)
                 .select("query", "score").collect())
    reach = min((least.get(k, 0) / len(q) ** 0.5 for k, q in enumerate(queries) if len(q)), default=0.0)
    return ranked(vectors.filter(F.col("length") >= reach * (1 - 1e-9)), least)


def rank_documents(documents: DataFrame, queries: DataFrame, places: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``places`` best documents with a score for each query.

    Reads ``doc_id, text`` of the documents and ``item_id, text`` of the queries.
    """
    spark = documents.sparkSession
    last = (1 << 63) - 1  # where documents without an id go
    documents = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc_id"), "text")
    queries = queries.select("item_id", "text").distinct()
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = []
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(k, row.item_id) for k, row in enumerate(rows)],
                                      T.StructType([T.StructField("query", T.IntegerType()), queries.schema["item_id"]]))
        found.append(_rank_block(documents, [row.text for row in rows], places).join(F.broadcast(names), "query").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(last)).alias("doc_id"), "score"))
    return reduce(DataFrame.unionAll, found)
