"""Connected components of a link table by alternating star contractions.

Every node repeatedly attaches its larger neighbours, then its smaller ones, to
the smallest node it knows.  The links become stars around each component's
smallest node after a number of rounds logarithmic in the longest path.  Each
round is a grouping and a join, written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.sources.storage import store_and_read


def _attach(links: DataFrame, larger: bool) -> DataFrame:
    """Attach each node's larger (or smaller) neighbours to its smallest neighbour or itself."""
    if larger:
        links = links.union(links.select("v", "u"))
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    joined = links.join(least, "u")
    if larger:
        moved = joined.filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
    return moved.filter("u != v")


def contracted(links: DataFrame) -> DataFrame:
    """Links ``u, v`` with ``u > v`` after one round; they connect the same nodes over shorter paths."""
    return store_and_read(_attach(_attach(links, larger=True), larger=False).distinct(), "components")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id, component_id`` for every node with a link to another; the component is its smallest node."""
    now = contracted(links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")))
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("u", "v")))
    seen = now.select(state).first()
    while seen[0][0]:
        now = contracted(now)
        last, seen = seen, now.select(state).first()
        if seen == last:
            break
    return now.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
        now.select(F.col("v"), F.col("v")).distinct())
