"""Find benchmark passages in documents with spaced seeds.

A seed hashes seven or eight of ten neighbouring words; five fixed masks say which
positions it ignores, so a passage with substituted words still shares
seeds with its original, also if every third or fourth word is another.  The
benchmark's seeds are joined with those of every position of every document.
Around each hit the benchmark item is laid over the document, and the words that
agree are counted.  An item counts as found when at
least 16 of its words, or 70% of a shorter item, stand where they should.  Items
under ten words are too short for substitutions: their seed is the whole item,
and they count only word by word.

Words are compared in lower case.  Defined cases: NULL and blank texts and items
have no seeds and are never found; repeated rows are each found;
empty tables give no findings.  Documents are told apart by their text, so
repeated or NULL ids do no harm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.texts import words
from tillstar.sources.storage import store_and_read

MASKS = ("1101101011", "1110010111", "1011101101", "1101101101", "1110111011")
SPAN = 10
ENOUGH_WORDS = 16
ENOUGH_SHARE = 0.7
BROADCAST_SEEDS = 2_000_000  # 16 bytes each; larger benchmarks are joined by shuffling


def _seeds(rows: DataFrame, keys: list[str], masks: Sequence[str]) -> DataFrame:
    """One row for each mask at each position of ``tokens`` where it fits: the keys, ``at`` and ``seed``."""
    windows = F.arrays_zip(*[F.slice("tokens", k + 1, F.size("tokens")).alias(f"w{k}") for k in range(SPAN)])
    placed = rows.select(*keys, F.posexplode(windows).alias("at", "w"))
    seeds = [F.when(F.col(f"w.w{len(mask) - 1}").isNotNull(),
                    F.xxhash64(F.lit(mask), *[F.col(f"w.w{k}") for k, used in enumerate(mask) if used == "1"])) for mask in masks]
    return placed.select(*keys, "at", F.explode(F.array(*seeds)).alias("seed")).filter("seed IS NOT NULL")


def _tokens(text: Column) -> Column:
    return F.transform(words(F.lower(text)), lambda word: F.xxhash64(word))


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_key, item_id, matched_words, item_words, start_word`` for every passage found.

    Reads ``doc_id, text`` of the documents and ``item_id, text`` of the
    benchmark.  ``start_word`` is where the item begins in the document,
    counted from 0; it is negative when the item's beginning is cut off.
    """
    items = benchmark.select("item_id", _tokens(F.col("text")).alias("tokens"))
    size = F.size("tokens")
    short = sorted(row[0] for row in items.select(size).distinct().filter(size.between(1, SPAN - 1)).collect())
    placed = _seeds(items.filter(size >= SPAN), ["item_id"], MASKS)
    for n in short:
        placed = placed.unionByName(_seeds(items.filter(size == n), ["item_id"], ["1" * n]))
    seeds = store_and_read(placed.groupBy("seed", "item_id").agg(F.collect_set("at").alias("places")), "benchmark-seeds")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    tokens = documents.select(text_key(F.col("text")).alias("text_key"), _tokens(F.col("text")).alias("tokens"))
    hits = (_seeds(tokens, ["text_key"], [*MASKS, *("1" * n for n in short)]).join(seeds, "seed")
            .select("text_key", "item_id", F.explode(F.transform("places", lambda place: F.col("at") - place)).alias("start_word")).distinct())
    hits = store_and_read(hits, "benchmark-hits")

    own = documents.select("doc_id", "text", text_key(F.col("text")).alias("text_key")).join(hits, "text_key")
    laid = (own.select("doc_id", "text_key", "item_id", "start_word", _tokens(F.col("text")).alias("document"))
            .join(items.withColumnRenamed("tokens", "item"), "item_id"))
    skipped, start = F.greatest(-F.col("start_word"), F.lit(0)), F.greatest("start_word", F.lit(0))
    pairs = F.arrays_zip(F.slice("document", start + 1, F.size("item") - skipped).alias("a"),
                         F.slice("item", skipped + 1, F.size("item") - skipped).alias("b"))
    found = laid.select(
        "doc_id", "text_key", "item_id", F.size(F.filter(pairs, lambda pair: pair["a"] == pair["b"])).alias("matched_words"),
        F.size("item").alias("item_words"), "start_word")
    enough = F.least(F.lit(ENOUGH_WORDS), F.ceil(ENOUGH_SHARE * F.col("item_words")))
    return found.filter(F.col("matched_words") >= F.when(F.col("item_words") < SPAN, F.col("item_words")).otherwise(enough))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage."""
    found = store_and_read(find_passages(documents, benchmark).select(
        F.col("text_key").alias("__found")).distinct(), "contaminated-texts")
    return documents.join(found, text_key(F.col("text")) == F.col("__found"), "left_anti")
