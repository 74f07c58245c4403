"""Near-duplicate documents by HyperMinHash sketches and exact confirmation.

Each document's word shingles are hashed once.  The first bits of a hash choose
one of 256 buckets; a bucket keeps the smallest remaining hash, compressed to
its leading-zero count and ten mantissa bits.  Groups of six registers form
bands, and documents that share a band are candidates.  A Jaccard estimate,
corrected for registers that agree by chance, discards hopeless candidates, and
the rest are confirmed on their full shingle sets.

No pairs are formed inside a group.  Documents with equal shingle sets are
represented by one of them.  In each round every band names one of its documents
at random, and every other document is compared with those that most of its bands
name.  So the first round compares each document once, later ones a few times, however large its group is.  Rounds
end when they hardly connect anything any more.

Documents that share a band but are still apart then get exact candidates, and so
do short ones: with few shingles most buckets are empty and borrow, so bands fail together.
With all shingles in one order, rare ones first, two sets can reach the
similarity only if they share one of their first few shingles, with enough others
after it.  So no link between them is missed.

Large families of similar texts would share even their rare shingles.  Their members are compared
by how they differ from the family's centre, the shingles that most of them hold: two sets reach
the similarity only if they are close to the centre together or share enough of these differences.
That holds whatever the centre is, so the links stay exact.

Two sets with similarity ``s`` share one of the 42 bands with probability
``1 - (1 - s**6)**42``: 0.999997 at 0.8 and more above it.  That holds from about 60
shingles on; pairs with a smaller set don't depend on bands.

Defined cases: a NULL or blank text has an empty set, links with nothing and is
kept; a text shorter than a shingle is one shingle; a row without ``doc_id``
is its own component with a NULL id and is kept; repeated rows are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components, contracted
from tillstar.llm.texts import WordHashes, scramble, shingles
from tillstar.sources.storage import store_and_read

BUCKET_BITS = 8
MANTISSA_BITS = 10
BAND_WIDTH = 6
WORTHWHILE = 0.02  # share of the documents that a round must connect for another to follow
LATER_LEADERS = 3  # that a document is compared with in each round after the first
SHORT_SET = 60
ORDER_BITS = 20
ORDER_SAMPLE = 20_000  # documents whose shingles are counted to tell rare from common ones
LARGE_FAMILY = 50
CENTRE_SAMPLE = 100  # members, on average, whose shingles are counted to find a family's centre

_BUCKETS = 1 << BUCKET_BITS
# Bands take registers from all over: neighbours of an empty bucket hold the same borrowed value.
_ORDER = np.random.default_rng(1).permutation(_BUCKETS)
_SKETCH = ("doc_id long, n_shingles long, digest binary, registers binary, "
           "bands array<long>")


def registers_of(hashes: np.ndarray) -> np.ndarray:
    """Compressed minimum of every bucket (16 bits each; 0 where a bucket is empty).

    ``hashes`` must be sorted, so the first hash of a bucket is its minimum.
    """
    out = np.zeros(_BUCKETS, np.uint16)
    if not len(hashes):
        return out
    bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    rest = hashes[first] << np.uint64(BUCKET_BITS) | np.uint64(1 << (BUCKET_BITS - 1))
    exponent = np.frexp(rest.astype(np.float64))[1]
    exponent -= (rest < np.ldexp(1.0, exponent - 1).astype(np.uint64)).astype(exponent.dtype)
    zeros = 64 - exponent
    mantissa = (rest << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    out[bucket[first]] = ((zeros.astype(np.uint64) + np.uint64(1)) << np.uint64(MANTISSA_BITS)
                          | mantissa).astype(np.uint16)
    return out


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; an empty bucket borrows the next filled one."""
    filled = np.flatnonzero(registers)
    if not len(filled):
        return np.zeros(0, np.int64)
    source = np.searchsorted(filled, np.arange(_BUCKETS))
    dense = registers[filled[source % len(filled)]][_ORDER]
    bands = _BUCKETS // BAND_WIDTH
    rows = dense[:bands * BAND_WIDTH].reshape(bands, BAND_WIDTH).astype(np.uint64)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(BAND_WIDTH):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k]
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def chance_agreement(n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Probability that a register agrees although its two minima come from unrelated shingles."""
    level = np.arange(1, 58)[:, None]
    mass = [(1 - 2.0 ** -level) ** (n / _BUCKETS) - (1 - 2.0 ** (1 - level)) ** (n / _BUCKETS)
            for n in (np.maximum(n_a, 1), np.maximum(n_b, 1))]
    return (mass[0] * mass[1]).sum(0) / (1 << MANTISSA_BITS)


def upper_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Collision-corrected Jaccard estimates of sketch pairs plus five standard errors."""
    used = np.maximum(((a != 0) | (b != 0)).sum(1), 1)
    agree = ((a == b) & (a != 0)).sum(1) / used
    chance = chance_agreement(n_a, n_b)
    return (agree - chance) / (1 - chance) + 5 * np.sqrt(0.16 / used) + 1 / used


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            sizes, digests, registers, bands = [], [], [], []
            for text in batch.column("text"):
                found = shingles(known.of(text.as_py()), width)
                own = registers_of(found)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                registers.append(own.tobytes() if len(found) else None)
                bands.append(band_keys(own))
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.array(registers, pa.binary()),
                pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *bands])),
            ], names=["doc_id", "n_shingles", "digest", "registers", "bands"])
    return run


def _plausible(least: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            if len(pairs):
                a, b = (np.frombuffer(b"".join(pairs[c]), np.uint16).reshape(-1, _BUCKETS)
                        for c in ("registers_a", "registers_b"))
                high = upper_similarity(a, b, pairs["n_a"].to_numpy(float), pairs["n_b"].to_numpy(float))
                yield pairs.loc[high >= least, ["a", "b"]]
    return run


def _confirmed(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, leader, leader_set = WordHashes(), None, None
        for pairs in batches:
            linked = []
            for text_a, text_b in zip(pairs.column("text_a"), pairs.column("text_b")):  # one pair of texts at a time
                text_a = text_a.as_py()
                if text_a != leader or leader_set is None:
                    leader, leader_set = text_a, shingles(known.of(text_a), width)
                other = shingles(known.of(text_b.as_py()), width)
                both = len(np.intersect1d(leader_set, other, assume_unique=True))
                linked.append(both > 0 and 100 * both >= percent * (len(leader_set) + len(other) - both))
            yield pairs.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def _gathered(ids: DataFrame, leaders: DataFrame, documents: DataFrame) -> DataFrame:
    """Texts and registers of the documents ``ids``, stored once for all comparisons to come."""
    ids = ids.select("doc_id").distinct()
    return store_and_read(documents.join(ids, "doc_id").join(leaders.select("doc_id", "n_shingles", "registers"), "doc_id"),
                          "near-texts")


def _links(pairs: DataFrame, gathered: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The candidate pairs (a, b) that really reach the similarity, and those that do by their registers."""
    def side(x: str, column: str) -> DataFrame:
        size = [F.col("n_shingles").alias(f"n_{x}")] if column == "registers" else []
        return gathered.select(F.col("doc_id").alias(x), F.col(column).alias(f"{column}_{x}"), *size)

    likely = store_and_read(pairs.join(side("b", "registers"), "b").join(side("a", "registers"), "a")
                            .mapInPandas(_plausible(percent / 100), "a long, b long"), "near-candidates")
    return store_and_read(likely.join(side("b", "text"), "b").join(side("a", "text"), "a")
                          .mapInArrow(_confirmed(width, percent), "a long, b long"), "near-links"), likely


def _nearest(links: DataFrame) -> DataFrame:
    """``id, component_id`` with the smallest node each is linked to, which after a contraction is nearly always its component.

    What this leaves apart is at worst compared once more.
    """
    return links.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component_id"))


def _with_parts(members: DataFrame, found: DataFrame) -> DataFrame:
    """The members of all bands with the ``part`` that each is in so far.

    A part is the ``family`` of ``members`` where they have one, else the component.
    """
    family = [c for c in members.columns if c == "family"]
    return members.join(found.select(F.col("id").alias("doc_id"), "component_id"), "doc_id", "left").withColumn(
        "part", F.coalesce(*family, "component_id", "doc_id")).drop("component_id", *family)


def _placed(members: DataFrame, found: DataFrame) -> DataFrame:
    """The members with their parts; only bands with several."""
    placed = _with_parts(members, found)
    several = placed.groupBy("band").agg(F.min("part").alias("least"), F.max("part").alias("most"))
    return store_and_read(placed.join(several.filter("least != most").select("band"), "band"), "near-placed")


def _with_leader(placed: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of each document b with the most frequent of the random leaders of its bands that it isn't connected to.

    At first all bands of a group agree on its leader, and one is enough; later turns try a different one in each band.
    """
    luck = F.xxhash64("doc_id", F.lit(turn), *(["band"] if turn else []))
    leader = placed.groupBy("band").agg(
        F.min(F.struct(luck, F.col("doc_id").alias("a"), F.col("part").alias("own"))).alias("leader"),
        F.min("part").alias("least"), F.max("part").alias("most")).filter("least != most")
    named = placed.join(leader.select("band", "leader.a", "leader.own"), "band").filter("part != own")
    return (named.select(F.col("doc_id").alias("b"), "a").repartition("b")  # once for both groupings
            .groupBy("b", "a").agg(F.count("*").alias("times"))
            .groupBy("b").agg(F.sort_array(F.collect_list(F.struct("times", F.xxhash64("a"), "a")), asc=False).alias("named"))
            .select(F.explode(F.slice("named", 1, LATER_LEADERS if turn else 1)["a"]).alias("a"), "b"))


def _counts(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = WordHashes(), np.zeros(1 << ORDER_BITS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(counts, shingles(known.of(text.as_py()), width) >> np.uint64(64 - ORDER_BITS), 1)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], names=["slot", "n"])
    return run


def _commonness(texts: DataFrame, width: int) -> np.ndarray:
    """A level for each slot of shingle hashes that grows with their number.

    Any order of the shingles gives the same links, a good one only fewer candidates; so a sample
    and slots that several shingles share are enough.
    """
    share = min(1.0, ORDER_SAMPLE / max(texts.count(), 1))
    counted = (texts.sample(share, 1).select("text").mapInArrow(_counts(width), "slot long, n long")
               .groupBy("slot").agg(F.sum("n").alias("n")).filter("n > 1").toArrow())
    levels = np.zeros(1 << ORDER_BITS, np.uint8)
    levels[counted["slot"].to_numpy()] = 8 * np.log2(counted["n"].to_numpy())
    return levels


def _held(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for family, text in zip(batch.column("family").to_pylist(), batch.column("text")):
                found = shingles(known.of(text.as_py()), width)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), family, np.int64)),
                                                  pa.array(found.view(np.int64))], names=["family", "shingle"])
    return run


def _large_families(texts: DataFrame, families: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, family`` of the ``texts`` in large families, and the ``centre`` of each family."""
    member = texts.select("doc_id").distinct().join(
        families.select(F.col("id").alias("doc_id"), F.col("component_id").alias("family")), "doc_id")
    large = member.groupBy("family").agg(F.count("*").alias("n")).filter(f"n >= {LARGE_FAMILY}")
    member = store_and_read(member.join(large, "family"), "near-families")
    few = member.filter(F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / CENTRE_SAMPLE)) == 0)
    counted = few.groupBy("family").agg(F.count("*").alias("counted"))
    held = texts.join(few, "doc_id").select("family", "text").mapInArrow(_held(width), "family long, shingle long")
    centres = store_and_read(
        held.groupBy("family", "shingle").agg(F.count("*").alias("n")).join(counted, "family").filter("2 * n > counted")
        .groupBy("family").agg(F.collect_list("shingle").alias("centre")), "near-centres")
    return member.join(centres, "family", "left_semi").select("doc_id", "family"), centres


def _rarest(width: int, percent: int, levels: np.ndarray):
    """The first differences of each set from its ``centre`` or, without that column, from the empty set.

    With ``d`` differences of a set of ``n``, its ``excess`` is ``(100 + percent) * d - (100 - percent) * n``.
    Two sets reach the similarity if and only if ``2 * (100 + percent)`` times their common differences is at least
    the sum of their excesses.  ``left`` counts the differences from one on; a row with 0 left stands for the whole
    set of a family's member.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, centre, key = WordHashes(), np.zeros(0, np.uint64), None
        for batch in batches:
            centred = "centre" in batch.schema.names
            for k, (doc_id, family) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("family").to_pylist())):
                if centred:
                    centre = np.sort(batch.column("centre")[k].values.to_numpy().view(np.uint64))
                    key, family = scramble(np.array([family], np.int64).view(np.uint64)), None
                found = shingles(known.of(batch.column("text")[k].as_py()), width)
                apart = np.setxor1d(found, centre, assume_unique=True)
                apart = apart[np.argsort(levels[apart >> np.uint64(64 - ORDER_BITS)], kind="stable")]
                excess = (100 + percent) * len(apart) - (100 - percent) * len(found)
                size = max(len(centre), percent * len(found) / 100)  # of the other set where its excess is least
                needed = (excess + 2 * percent * size - (100 + percent) * len(centre)) / (2 * (100 + percent))
                left = np.arange(len(apart), 0, -1)
                left = left[left >= needed - 1e-6]
                bands = apart[:len(left)]
                if centred:  # differences count within the family only
                    bands, left = np.append(bands ^ key, key), np.append(left, 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(left), doc_id, np.int64)), pa.array(left), pa.array(np.full(len(left), excess)),
                     pa.array(bands.view(np.int64)), pa.repeat(pa.scalar(family, pa.int64()), len(left))],
                    names=["doc_id", "left", "excess", "band", "family"])
    return run


def _sharing_rare(placed: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) apart so far that share a rare difference and have enough others after it.

    Members of a difference's largest part are only met by the others, not by each other.  Sets so close to their
    centre that they need not share any difference are all linked to the closest one.
    """
    whole, rare = placed.filter("left = 0"), placed.filter("left > 0")
    closest = whole.groupBy("band").agg(F.min(F.struct("excess", "doc_id", "part")).alias("closest"))
    central = (whole.join(closest, "band").filter("part != closest.part AND excess + closest.excess <= 0")
               .select(F.col("closest.doc_id").alias("doc_id_a"), F.col("doc_id").alias("doc_id_b")))
    largest = rare.groupBy("band", "part").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "part")).alias("largest")).select("band", F.col("largest.part").alias("main"))
    one, other = (rare.select("band", *[F.col(c).alias(f"{c}_{x}") for c in ("doc_id", "part", "left", "excess")])
                  for x in "ab")
    return (one.join(largest, "band").filter("part_a != main").join(other, "band")
            .filter("part_a != part_b AND (part_b = main OR doc_id_a < doc_id_b)")
            .filter(F.expr(f"{2 * (100 + percent)} * least(left_a, left_b) >= excess_a + excess_b"))
            .select("doc_id_a", "doc_id_b").union(central)
            .select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct())


def exact_candidates(texts: DataFrame, found: DataFrame, width: int, percent: int,
                     families: DataFrame | None = None) -> DataFrame:
    """Pairs (a, b) of ``texts``, not in one part of ``found``, that connect all that the similarity connects.

    Documents of one part must be connected; connected ones may still be in several.
    ``families`` are components of similar texts, each made of whole parts of ``found``; without them
    these are ``found`` itself.  They don't change what is connected, only how many pairs it takes.
    """
    member, centres = _large_families(texts, families or found, width)
    texts, rarest = texts.select("doc_id", "text"), _rarest(width, percent, _commonness(texts, width))
    schema = "doc_id long, left long, excess long, band long, family long"
    rows = texts.join(member, "doc_id", "left").mapInArrow(rarest, schema).union(
        texts.join(member, "doc_id").join(centres, "family").mapInArrow(rarest, schema))
    return _sharing_rare(_placed(store_and_read(rows, "near-rarest"), found), percent)


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Two documents are linked when their shingle sets share at least ``percent``
    of their union; ``component_id`` is the smallest ``doc_id`` reachable over
    links, and the document that bears it is the one kept.  Reads the columns
    ``doc_id`` and ``text``.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = store_and_read(documents.mapInArrow(_sketches(shingle_words), _SKETCH), "near-sketches")
    known = sketches.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
    several = known.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    copies = store_and_read(known.select("doc_id", "digest").join(several.filter("first_id < last_id"), "digest")
                            .filter("doc_id != first_id").select("doc_id", "digest", "first_id").distinct(), "near-copies")
    leaders = store_and_read(known.join(copies, ["doc_id", "digest"], "left_anti").drop("digest"), "near-leaders")

    banded = leaders.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    members = store_and_read(banded.join(shared, "band"), "near-bands")
    gathered = _gathered(members, leaders, documents)
    compared, placed, links, similar = gathered.count(), members.withColumn("part", F.col("doc_id")), None, None
    connected = turn = 0
    while True:
        new, likely = _links(_with_leader(placed, turn), gathered, shingle_words, percent)
        similar = similar.union(likely) if similar else likely
        new_links = new.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        links, turn = contracted(links.union(new_links) if links else new_links), turn + 1
        before, connected = connected, links.count()
        if connected - before <= WORTHWHILE * compared:
            break
        placed = _with_parts(members, _nearest(links))
    found = _nearest(links)
    placed = _placed(members, found)
    short = leaders.filter(F.col("n_shingles") * percent < 100 * SHORT_SET)
    apart = _gathered(placed.select("doc_id").union(short.select("doc_id")), leaders, documents)
    families = connected_components(links.toDF("a", "b").union(similar), "a", "b")
    new, _ = _links(exact_candidates(apart, found, shingle_words, percent, families), apart, shingle_words, percent)
    found = connected_components(links.toDF("a", "b").union(new), "a", "b")
    found = found.withColumnRenamed("id", "first_id")

    return (sketches.select("doc_id", "n_shingles", "digest").join(copies, ["doc_id", "digest"], "left")
            .withColumn("first_id", F.when(F.col("digest").isNotNull(), F.coalesce("first_id", "doc_id")))
            .join(found, "first_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "first_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept")))
