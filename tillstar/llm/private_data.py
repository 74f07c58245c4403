"""Personal data: plain patterns first, then contexts that the matches themselves teach.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form.  These seeds induce lexical patterns: the two words before them.  A
pattern earns trust from the share of its occurrences in the whole corpus that
an identifier follows, an identifier from the patterns it occurs with, and both
are scored in turns over the graph of patterns and identifiers.  Trusted
patterns then mark identifiers whose form no rule knows, such as a phone number
without its country code after the words that usually introduce one.

Defined cases: a NULL or empty text has no findings; repeated rows have equal
ones; an empty table stays empty.  Positions are code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.texts import WordHashes, scramble
from tillstar.sources.storage import store_and_read

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![^\s])[^\s0-9]{0,40}[0-9][^\s]*")
_REACH = 300  # characters before an identifier in which its two context words are sought
_FILTER_BITS = 20

_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())])
_MENTION = pa.struct([("context", pa.int64()), ("value", pa.string()), ("start", pa.int32()),
                      ("end", pa.int32()), ("kind", pa.int32())])
_FOUND = ("doc_id long, base array<struct<start: int, end: int, kind: int>>, mentions array<struct<"
          "context: long, value: string, start: int, end: int, kind: int>>")


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        else:
            free = at + 1
        at = text.find("@", free)


def base_spans(text: str | None) -> list[tuple[int, int, int]]:
    """Start, end and number of the kind of every match, in order."""
    if not text:
        return []
    found = [(*span, 0) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), 2))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((*m.span(), 3))
    return sorted(found, key=lambda span: (span[0], span[2]))


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash for every two neighbouring words."""
    return scramble(hashes[:-1] * np.uint64(3) + hashes[1:]).view(np.int64)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in batches:
        bases, mentions = [], []
        for text in batch.column("text").to_pylist():
            base = base_spans(text)
            own = [(text[a:b], a, b, kind) for a, b, kind in base]
            taken = [(a, b) for a, b, _ in base]
            for m in _NUMBER.finditer(text or ""):
                a, b = m.span()
                if sum(c.isdigit() for c in m[0]) >= 5 and not any(x < b and a < y for x, y in taken):
                    b -= len(m[0]) - len(m[0].rstrip(".,;:!?)'\""))
                    own.append((text[a:b], a, b, None))
            placed = []
            for value, a, b, kind in own:
                before = known.of(text[max(0, a - _REACH):a])[-2:]
                if len(before) == 2:
                    placed.append({"context": int(_pairs(before)[0]), "value": value, "start": a, "end": b, "kind": kind})
            bases.append([{"start": a, "end": b, "kind": kind} for a, b, kind in base])
            mentions.append(placed)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(bases, pa.list_(_SPAN)), pa.array(mentions, pa.list_(_MENTION))],
            names=["doc_id", "base", "mentions"])


def _occurrences(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often the contexts of ``patterns`` occur in the whole corpus.

    Tasks count the contexts that pass a filter of fixed size, whatever the
    number of patterns; a join removes those that passed it by chance.
    """
    size = 1 << _FILTER_BITS
    wanted = np.zeros(size, bool)
    wanted[[row[0] for row in patterns.select(F.pmod("context", F.lit(size))).distinct().collect()]] = True
    packed = np.packbits(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, passes = WordHashes(), np.unpackbits(packed).astype(bool)
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for text in batch.column("text").to_pylist():
                pairs = _pairs(known.of(text))
                found.append(pairs[passes[pairs & size - 1]])
            contexts, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(contexts), pa.array(n)], names=["context", "n"])

    counted = documents.select("text").mapInArrow(count, "context long, n long")
    return counted.groupBy("context").agg(F.sum("n").alias("occurrences")).join(
        patterns.select("context").distinct(), "context", "left_semi")


def learn_patterns(documents: DataFrame, found: DataFrame, min_seeds: int = 5, least: float = 0.5,
                   rounds: int = 3) -> DataFrame:
    """Trusted contexts: ``context, kind, trust``.

    ``found`` is the stored result of the plain patterns.  Only contexts of at
    least ``min_seeds`` different seeds of a kind are considered.
    """
    edges = store_and_read(
        found.select(F.explode("mentions").alias("m")).select("m.context", "m.value", "m.kind")
        .groupBy("context", "value", "kind").agg(F.count("*").alias("n")), "pii-edges")
    seeded = store_and_read(edges.filter("kind IS NOT NULL").groupBy("context", "kind").agg(
        F.count("*").alias("seeds")).filter(F.col("seeds") >= min_seeds), "pii-patterns")
    totals = store_and_read(_occurrences(documents, seeded), "pii-contexts")
    graph = store_and_read(
        edges.withColumnRenamed("kind", "own").join(seeded.drop("seeds"), "context").join(totals, "context")
        .filter("own IS NULL OR own = kind"), "pii-graph")
    believed = None
    for _ in range(rounds):
        belief = F.when(F.col("own").isNotNull(), 1.0)
        rows = graph
        if believed is None:
            belief = belief.otherwise(0.0)
        else:
            rows, belief = graph.join(believed, ["value", "kind"], "left"), belief.otherwise(F.coalesce("belief", F.lit(0.0)))
        patterns = store_and_read(rows.groupBy("context", "kind").agg(
            (F.sum(F.col("n") * belief) / F.max("occurrences")).alias("trust")), "pii-trust")
        believed = store_and_read(graph.filter("own IS NULL").join(patterns, ["context", "kind"]).groupBy(
            "value", "kind").agg(F.max("trust").alias("belief")), "pii-belief")
    return patterns.filter(F.col("trust") >= least)


def _joined(spans: str) -> str:
    names = ", ".join(f"'{kind}'" for kind in KINDS)
    return (f"array_join(transform({spans}, s -> concat(element_at(array({names}), s.kind + 1), ':', s.start, ':', "
            "s.end)), ',')")


def find_private_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``base`` and ``learned`` spans and both as text, for every row of ``documents``.

    A span is a struct of start, end and kind (its place in ``KINDS``); as text
    it is ``kind:start:end``, and spans are joined by commas in order of start
    and kind.  Reads ``doc_id`` and ``text``.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = store_and_read(documents.mapInArrow(_find, _FOUND).withColumn("row", F.monotonically_increasing_id()),
                           "pii-found")
    patterns = store_and_read(learn_patterns(documents, found), "pii-learned")
    best = patterns.groupBy("context").agg(F.max_by("kind", F.struct("trust", "kind")).alias("taught"))
    learned = (found.select("row", F.explode("mentions").alias("m")).filter("m.kind IS NULL")
               .select("row", "m.context", "m.start", "m.end").join(best, "context")
               .groupBy("row").agg(F.collect_set(F.struct("start", "end", F.col("taught").alias("kind"))).alias("learned")))
    none = F.expr("cast(array() as array<struct<start: int, end: int, kind: int>>)")
    return (found.join(learned, "row", "left").withColumn("learned", F.coalesce("learned", none))
            .withColumn("ordered", F.transform(
                F.array_sort(F.transform(F.concat("base", "learned"), lambda s: F.struct(s["start"], s["kind"], s["end"]))),
                lambda s: F.struct(s["start"], s["end"], s["kind"])))
            .select("doc_id", "base", "learned", F.expr(_joined("base")).alias("base_text"),
                    F.expr(_joined("ordered")).alias("text")))
