"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, a table of node pairs (a, b).

    Each round points every node at the first of itself and its neighbours and
    contracts the graph along these pointers, until no link is left.  The order is
    by value in even rounds, which closes stars at once, and by a hash in odd
    ones, so long chains shrink by a constant share too.  Rounds are written as
    tables; nothing but their number passes through the driver.  The component is
    one of its nodes, the same in every run.
    """
    links = materialize(links.select("a", "b").filter("a <> b").distinct(), "links")
    pointers: list[DataFrame] = []
    while not links.isEmpty():
        def order(node: str) -> F.Column:
            return F.lit(0).cast("long") if len(pointers) % 2 == 0 else F.xxhash64(node, F.lit(len(pointers)))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(F.struct(order("b").alias("o"), F.col("b").alias("node"))).alias("best"))
        own = F.struct(order("a").alias("o"), F.col("a").alias("node"))
        pointer = materialize(best.select(F.col("a").alias("node"), F.least("best", own)["node"].alias("to")), "pointers")
        pointers.append(pointer)
        moved = links
        for side in ("a", "b"):
            moved = moved.join(pointer.withColumnsRenamed({"node": side, "to": f"{side}_to"}), side).drop(side) \
                .withColumnRenamed(f"{side}_to", side)
        links = materialize(moved.select("a", "b").filter("a <> b").distinct(), "links")
    if not pointers:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = pointers.pop().withColumnRenamed("to", "component")
    while pointers:
        later = found.withColumnRenamed("node", "to")
        found = pointers.pop().join(later, "to", "left").select(
            "node", F.coalesce("component", "to").alias("component"))
    return found
