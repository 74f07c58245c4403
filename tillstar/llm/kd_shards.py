"""Deal documents into shards of nearly equal bytes with a k-d tree over their metadata.

Starting from all documents, every part that still has to hold several shards is
cut across its widest dimension at the point where the bytes to its left fit the
shards on that side.  Neighbouring documents share length and language, so a
reader who wants some of them opens few shards.

Each cut is located by adding up bytes per coordinate, then per text hash among
the documents on that coordinate, then per document hash.  Thus equal texts stay
together unless they outweigh a twentieth of a shard, and a group that holds a
third of all rows is still cut.  Only cuts are kept between steps, one row per
part; no step sorts documents.

Defined cases: a NULL text has no bytes of its own, a NULL coordinate is the
lowest; equal rows are told apart only by their number; an empty table stays
empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.sources.storage import store_and_read

OVERHEAD = 8  # bytes that a document takes beside its text
_LEVELS = 4096
_KEPT_TOGETHER = 0.05
_LANES = 256


def scaled(value: Column) -> Column:
    """A coordinate for a number: 64 steps for each doubling."""
    return F.least(F.coalesce(F.floor(F.log2(1 + F.greatest(value, F.lit(0)).cast("double")) * 64), F.lit(0)),
                   F.lit(_LEVELS - 1)).cast("int")


def named(value: Column) -> Column:
    """A coordinate for a name: equal names meet, their order has no meaning."""
    return F.when(value.isNull(), 0).otherwise(F.pmod(F.xxhash64(value), F.lit(_LEVELS))).cast("int")


def placed(documents: DataFrame, dimensions: Sequence[Column]) -> DataFrame:
    """Add ``place``: bytes, coordinates, and hashes of text and document (``doc_id``, ``text``)."""
    return documents.withColumn("place", F.struct(
        (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("long").alias("size"),
        F.array(*dimensions).alias("at"),
        F.pmod(F.xxhash64("text"), F.lit(1 << 16)).alias("text_hash"),
        F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 16)).alias("row_hash")))


def _cut(sizes: DataFrame, by: list[str], value: str) -> DataFrame:
    """Of each group, the value at which the bytes reach ``goal``; what lies before it is taken off."""
    upto = F.sum("size").over(Window.partitionBy(*by).orderBy(value))
    return (sizes.withColumn("upto", upto).filter("upto > goal AND upto - size <= goal")
            .withColumn("goal", F.col("goal") - F.col("upto") + F.col("size")).drop("upto"))


def _cuts(rows: DataFrame, spreads: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Where to cut every part that has several shards to fill, and the spread of each dimension."""
    open_rows = rows.filter("leaves > 1").select("shard", "leaves", "place.*")
    steps = store_and_read(open_rows.select("shard", "leaves", "size", F.posexplode("at").alias("dimension", "step"))
                           .groupBy("shard", "leaves", "dimension", "step").agg(F.sum("size").alias("size")), "kd-steps")
    spread = (F.max("step") - F.min("step") + 1).alias("spread")
    if spreads is None:
        spreads = store_and_read(steps.groupBy("dimension").agg(spread.alias("whole")), "kd-spreads")
    widest = (steps.groupBy("shard", "dimension").agg(spread, F.sum("size").alias("bytes")).join(spreads, "dimension")
              .groupBy("shard").agg(F.max(F.struct(F.col("spread") / F.col("whole"), F.col("dimension"), "bytes"))
                                    .alias("best")).select("shard", "best.dimension", "best.bytes"))
    aimed = steps.join(widest, ["shard", "dimension"]).withColumn(
        "goal", F.col("bytes") * F.floor(F.col("leaves") / 2) / F.col("leaves"))
    first = store_and_read(_cut(aimed, ["shard"], "step").withColumn("leaf", F.col("bytes") / F.col("leaves"))
                           .drop("size", "bytes"), "kd-cuts")
    on_step = (open_rows.drop("leaves").join(first, "shard")
               .filter(F.element_at("at", F.col("dimension") + 1) == F.col("step")))
    keys = ["shard", "leaves", "dimension", "step", "leaf", "goal"]
    second = store_and_read(_cut(on_step.groupBy(*keys, "text_hash").agg(F.sum("size").alias("size")),
                                 ["shard"], "text_hash").withColumnRenamed("size", "group_size"), "kd-cuts")
    on_text = on_step.drop("goal", "leaves", "dimension", "step", "leaf").join(second, ["shard", "text_hash"])
    third = _cut(on_text.groupBy(*keys, "text_hash", "group_size", "row_hash").agg(F.sum("size").alias("size")),
                 ["shard"], "row_hash").select("shard", "row_hash", "size", F.col("goal").alias("rest"))
    whole = F.col("group_size") <= _KEPT_TOGETHER * F.col("leaf")
    cuts = second.join(third, "shard").select(
        "shard", "dimension", "step", "text_hash",
        F.when(whole, F.when(F.col("goal") * 2 > F.col("group_size"), 1 << 16).otherwise(0))
        .otherwise(F.col("row_hash") + (F.col("rest") * 2 > F.col("size")).cast("int")).alias("row_hash"))
    return store_and_read(cuts, "kd-cuts"), spreads


def _descend(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Send each document to its side of the cut through its part."""
    here = F.struct(F.element_at("place.at", F.col("cut.dimension") + 1).alias("step"),
                    F.col("place.text_hash").alias("text_hash"), F.col("place.row_hash").alias("row_hash"))
    there = F.struct(F.col("cut.step").cast("int").alias("step"), F.col("cut.text_hash").alias("text_hash"),
                     F.col("cut.row_hash").cast("long").alias("row_hash"))
    left = F.floor(F.col("leaves") / 2).cast("int")
    right = here >= there
    cuts = cuts.select(F.col("shard").alias("__part"), F.struct("*").alias("cut"))
    return (rows.join(cuts, rows["shard"] == cuts["__part"], "left")
            .withColumn("__right", F.when(F.col("leaves") > 1, F.coalesce(right, F.lit(False))))
            .withColumn("shard", F.col("shard") + F.when(F.col("__right"), left).otherwise(0))
            .withColumn("leaves", F.when(F.col("__right"), F.col("leaves") - left)
                        .when(~F.col("__right"), left).otherwise(F.col("leaves")))
            .drop("__part", "cut", "__right"))


def grow(rows: DataFrame, shards: int) -> list[DataFrame]:
    """The cuts of every level for ``shards`` shards; pass a stored table with ``place``."""
    levels, spreads = [], None
    rows = _root(rows.select("place"), shards)
    for _ in range((shards - 1).bit_length()):
        cuts, spreads = _cuts(rows, spreads)
        levels.append(cuts)
        rows = store_and_read(_descend(rows, cuts), "kd-parts")
    return levels


def _root(rows: DataFrame, shards: int) -> DataFrame:
    return rows.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)})


def assign(rows: DataFrame, levels: list[DataFrame], shards: int) -> DataFrame:
    """Add the column ``shard`` to a table with ``place``."""
    rows = _root(rows, shards)
    for cuts in levels:
        rows = _descend(rows, cuts)
    return rows.drop("leaves")


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``slot``, counting each shard's documents from 0 without gaps.

    Every shard is numbered in 256 lanes side by side.
    """
    rows = rows.withColumn("__lane", F.pmod(F.xxhash64("doc_id"), F.lit(_LANES)))
    lanes = rows.groupBy("shard", "__lane").agg(F.count("*").alias("__rows"))
    before = Window.partitionBy("shard").orderBy("__lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = lanes.withColumn("__start", F.coalesce(F.sum("__rows").over(before), F.lit(0))).drop("__rows")
    own = F.row_number().over(Window.partitionBy("shard", "__lane").orderBy("doc_id"))
    return (rows.withColumn("__own", own).join(starts, ["shard", "__lane"])
            .withColumn("slot", F.col("__start") + F.col("__own") - 1).drop("__lane", "__own", "__start"))


def shard_documents(documents: DataFrame, dimensions: Sequence[Column], target_bytes: int) -> DataFrame:
    """Add ``shard``; there are as many shards as ``target_bytes`` apiece needs.

    Reads ``doc_id``, ``text`` and whatever ``dimensions`` (see :func:`scaled`
    and :func:`named`) refer to.  An existing column ``shard`` is replaced.
    """
    rows = placed(documents, dimensions).select("place", F.struct(
        *[f"`{c}`" for c in documents.columns if c.lower() != "shard"]).alias("row"))
    stored = store_and_read(rows.select("place"), "kd-places")
    total = stored.agg(F.sum("place.size")).first()[0] or 0
    shards = max(1, ceil(total / target_bytes))
    return assign(rows, grow(stored, shards), shards).select("row.*", "shard")
