"""Mix sources to target weights with Pareto order sampling.

The words of all documents are shared among the sources by weight; no source
gets more than ``max_copies`` times its own words, and what it can't use goes to
the others.  Inside a source every document gets as many whole copies as all of
them can have.  For the remaining words each has a chance of one more copy that
rises with the logarithm of its length, because long texts are scarcer: the
documents are ranked by random odds divided by their inclusion odds, and the
first ones are taken until the
source's words are spent; a few shorter ones fill what is left over.

The rank that ends a source's sample is found from a histogram of ranks, so only
the documents of one bin are ever sorted together, however large the source.
The random numbers are hashes of id and text: reruns agree.

Defined cases: NULL or blank texts have no words and are taken whole times only;
a NULL source is a source of its own; equal rows share one rank and one fate; an
empty table stays empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.texts import word_count
from tillstar.sources.storage import store_and_read

_BINS = 4096
_PLAN = ("source_key", "length_class", "copies", "last_rank", "extra_ranks")


def _rounded_up(source: Column) -> Column:
    """A source as a join key that is never NULL."""
    return F.concat(F.when(source.isNull(), "0").otherwise("1"), F.coalesce(source, F.lit("")))


def length_class(size: Column) -> Column:
    """0 for no words, then one more for each doubling."""
    return F.when(size > 0, F.floor(F.log2(size.cast("double"))) + 1).otherwise(0).cast("int")


def fill_up(rows: DataFrame, within: list[str], total: str, capacity: str, weight: str, into: str) -> DataFrame:
    """Share ``total`` by ``weight`` among the rows of a group, none above its ``capacity``.

    The rows that fill up first are those with the least capacity for their weight.
    """
    order = Window.partitionBy(*within).orderBy(F.expr(f"{capacity} / {weight}"), weight)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (rows.withColumn("__level", (F.col(total) - F.coalesce(F.sum(capacity).over(before), F.lit(0.0)))
                            / F.sum(weight).over(onward))
            .withColumn("__open", F.col("__level") * F.col(weight) < F.col(capacity))
            .withColumn("__level", F.max(F.when(F.col("__open"), F.col("__level"))).over(
                Window.partitionBy(*within)))
            .withColumn(into, F.least(F.col(capacity), F.coalesce(F.col("__level") * F.col(weight),
                                                                  F.col(capacity))))
            .drop("__level", "__open"))


def targets(sizes: DataFrame, weights: DataFrame, max_copies: int = 3) -> DataFrame:
    """``source_key, source, source_size, target`` from the sources' sizes and weights.

    ``sizes`` has one row per source, ``weights`` the columns ``source, weight``.
    """
    known = weights.select(_rounded_up(F.col("source")).alias("source_key"), F.col("weight").cast("double"))
    rows = sizes.join(known, "source_key").withColumns({
        "capacity": (max_copies * F.col("source_size")).cast("double"),
        "total": F.sum("source_size").over(Window.partitionBy()).cast("double")})
    return fill_up(rows, [], "total", "capacity", "weight", "target").select(
        "source_key", "source", "source_size", "target")


def _fraction(copies: Column) -> Column:
    return copies - F.floor(copies)


def pareto_rank(chance: Column, luck: Column) -> Column:
    """Random odds over inclusion odds, brought into 0 to 1; NULL without a chance."""
    odds = luck / (1 - luck) * (1 - chance) / chance
    return F.when(chance > 0, odds / (1 + odds))


def with_luck(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Add ``mix``: size in words, source key, length class and a repeatable random number."""
    size = word_count(F.col(text))
    luck = (F.pmod(F.xxhash64(F.lit("mix"), doc_id, text), F.lit(1 << 52)) + 0.5) / (1 << 52)
    return documents.withColumn("mix", F.struct(
        size.alias("size"), _rounded_up(F.col(source).cast("string")).alias("source_key"), luck.alias("luck")))


def plan_mix(drawn: DataFrame, weights: DataFrame, max_copies: int = 3) -> tuple[DataFrame, DataFrame]:
    """The targets and, for each source and length class, how to sample it.

    ``drawn`` has the columns ``source`` and ``mix`` (see :func:`with_luck`); it
    is scanned four times, so pass a stored table.
    """
    rows = drawn.select("source", "mix.*").withColumn("length_class", length_class(F.col("size")))
    classes = store_and_read(rows.groupBy("source_key", "length_class").agg(
        F.sum("size").alias("class_size"), F.first("source").alias("source")), "mix-classes")
    sizes = classes.groupBy("source_key").agg(F.first("source").alias("source"),
                                              F.sum("class_size").alias("source_size"))
    goals = store_and_read(targets(sizes, weights, max_copies), "mix-targets")
    shares = fill_up(
        classes.filter("class_size > 0").join(goals.drop("source"), "source_key").withColumns({
            "whole": F.floor(F.col("target") / F.col("source_size")),
            "capacity": F.col("class_size").cast("double"),
            "pull": (F.col("class_size") * (1 + F.col("length_class"))).cast("double")})
        .withColumn("left_over", F.col("target") - F.col("whole") * F.col("source_size")),
        ["source_key"], "left_over", "capacity", "pull", "words")
    copies = store_and_read(shares.select("source_key", "length_class", "class_size", F.round(
        F.col("whole") + F.col("words") / F.col("class_size"), 9).alias("copies")), "mix-copies")
    due = copies.groupBy("source_key").agg(F.sum(_fraction(F.col("copies")) * F.col("class_size")).alias("due"))

    ranked = (rows.join(copies.drop("class_size"), ["source_key", "length_class"])
              .withColumn("rank", pareto_rank(_fraction(F.col("copies")), F.col("luck")))
              .filter("rank IS NOT NULL").withColumn("bin", F.floor(F.col("rank") * _BINS))
              .select("source_key", "size", "rank", "bin"))
    by_bin = Window.partitionBy("source_key").orderBy("bin")
    bins = (ranked.groupBy("source_key", "bin").agg(F.sum("size").alias("bin_size"))
            .withColumn("upto", F.sum("bin_size").over(by_bin)).join(due, "source_key")
            .filter("upto > due AND upto - bin_size <= due")
            .select("source_key", "bin", "due", (F.col("upto") - F.col("bin_size")).alias("sure")))
    bins = store_and_read(bins, "mix-bins")
    by_rank = Window.partitionBy("source_key").orderBy("rank")
    ends = (ranked.join(bins, ["source_key", "bin"])
            .withColumn("upto", F.col("sure") + F.sum("size").over(by_rank))
            .groupBy("source_key").agg(
                F.max(F.when(F.col("upto") <= F.col("due"), F.col("rank"))).alias("last_rank"),
                F.max(F.when(F.col("upto") <= F.col("due"), F.col("upto"))).alias("taken"))
            .join(bins, "source_key")
            .select("source_key", F.coalesce("last_rank", F.col("bin") / _BINS).alias("last_rank"),
                    (F.col("due") - F.coalesce("taken", "sure")).alias("gap")))
    ends = store_and_read(ends, "mix-ends")
    # One more document of each length, the longest first, wherever it fits what is left over.
    spare = (ranked.join(ends, "source_key").filter("rank > last_rank AND size <= gap")
             .groupBy("source_key", "gap", length_class(F.col("size"))).agg(F.min(F.struct("rank", "size")).alias("next"))
             .groupBy("source_key", "gap").agg(F.collect_list("next").alias("next")))
    fitting = F.aggregate(
        F.reverse(F.array_sort(F.transform("next", lambda one: F.struct(one["size"], one["rank"])))),
        F.struct(F.col("gap").alias("gap"), F.array().cast("array<double>").alias("ranks")),
        lambda left, one: F.when(one["size"] <= left["gap"], F.struct(
            (left["gap"] - one["size"]).alias("gap"),
            F.concat(left["ranks"], F.array(one["rank"])).alias("ranks"))).otherwise(left))
    plan = (copies.drop("class_size").join(ends.drop("gap"), "source_key", "left")
            .join(spare.select("source_key", fitting["ranks"].alias("extra_ranks")), "source_key", "left")
            .select("source_key", "length_class", "copies", F.coalesce("last_rank", F.lit(1.0)).alias("last_rank"),
                    F.coalesce("extra_ranks", F.array().cast("array<double>")).alias("extra_ranks")))
    return goals, store_and_read(plan, "mix-plan")


def take(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``, how often the mix takes each document, to a table with ``mix``."""
    names = {name: f"__{name}" for name in _PLAN}
    chance = _fraction(F.col("__copies"))
    rank = pareto_rank(chance, F.col("mix.luck"))
    chosen = (rank <= F.col("__last_rank")) | F.array_contains("__extra_ranks", rank)
    joined = (drawn.withColumn("__source_key", F.col("mix.source_key"))
              .withColumn("__length_class", length_class(F.col("mix.size")))
              .join(plan.withColumnsRenamed(names), ["__source_key", "__length_class"], "left"))
    return joined.withColumn("copies", F.coalesce(
        F.floor("__copies") + F.coalesce(chosen, F.lit(False)).cast("int"), F.lit(1)).cast("int")
    ).drop(*names.values())


def cycling_weights(sizes: DataFrame, cycle: tuple[int, ...]) -> DataFrame:
    """Weights for the sources in code-point order, NULL last, repeating ``cycle``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = reduce(lambda other, k: F.when(place % len(cycle) == k, cycle[k]).otherwise(other),
                    range(len(cycle)), F.lit(None))
    return sizes.select("source", weight.alias("weight"))


def mix_sources(documents: DataFrame, weights: DataFrame, max_copies: int = 3) -> DataFrame:
    """``documents`` with every row as often as the mix takes it.

    Reads ``doc_id``, ``text`` and ``source``; ``weights`` has ``source, weight``
    and must list every source.
    """
    documents = documents.select("doc_id", "text", "source", F.struct("*").alias("row"))
    stored = store_and_read(with_luck(documents).select("source", "mix"), "mix-sizes")
    _, plan = plan_mix(stored, weights, max_copies)
    taken = take(with_luck(documents), plan).filter("copies > 0")
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
