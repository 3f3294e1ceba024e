"""Influence scores in a network where every link passes on a share of its source's score."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import materialize

DAMPING = 0.85
# Largest relative change of a score in the last round.
TOLERANCE = 5e-6
MAX_ROUNDS = 200
# The links of one source are spread over this many parts, as one user may hold very many.
PARTS = 8


def link_shares(links: DataFrame) -> DataFrame:
    """(source, part, target, share): the share of a source's links that go to the target."""
    counts = materialize(links.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")), "link_counts")
    totals = counts.groupBy("source").agg(F.sum("n").alias("total"))
    return materialize(counts.join(totals, "source").select(
        "source", F.pmod(F.hash("target"), F.lit(PARTS)).alias("part"), "target",
        (F.col("n") / F.col("total")).alias("share")), "link_shares")


def influence_scores(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per node of ``links`` (source, target; repeated links count each time): node, score.

    A node's score is an equal base part plus ``damping`` times what its sources pass
    on; nodes without outgoing links pass theirs to all nodes.  Scores add up to 1.
    As the base is equal for all, a round only carries what was passed to linked nodes
    and one number.  Rounds go on until no score changes by more than ``tolerance``.
    Each is written as a table, so a lost executor costs one round at most.
    """
    shares = link_shares(links)
    nodes = materialize(shares.select(F.col("source").alias("node")).union(shares.select("target")).distinct(), "nodes")
    n = nodes.count()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("score"))
    placed = shares.repartition("source", "part").persist(StorageLevel.MEMORY_AND_DISK)
    base, passed = 1 / n, nodes.limit(0).select("node", F.lit(0.0).alias("passed"))
    try:
        for _ in range(MAX_ROUNDS):
            spread = passed.select(F.col("node").alias("source"), "passed",
                                   F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
            score = F.lit(base) + damping * F.coalesce("passed", F.lit(0.0))
            sent = placed.join(spread, ["source", "part"], "left").select(
                F.col("target").alias("node"), (F.col("share") * score).alias("passed"), F.lit(0.0).alias("before"))
            both = sent.union(passed.select("node", F.lit(0.0), "passed"))
            rounds = materialize(both.groupBy("node").agg(F.sum("passed").alias("passed"), F.sum("before").alias("before")),
                                 "influence_round")
            change = damping * F.abs(F.col("passed") - F.col("before")) / ((1 - damping) / n + damping * F.col("passed"))
            total, largest = rounds.agg(F.sum("passed"), F.max(change)).first()
            new_base = (1 - damping * total) / n
            done = largest <= tolerance and abs(new_base - base) <= tolerance * new_base
            base, passed = new_base, rounds.select("node", "passed")
            if done:
                break
        else:
            raise RuntimeError(f"scores still change by {largest} after {MAX_ROUNDS} rounds")
    finally:
        placed.unpersist()
    return nodes.join(passed, "node", "left").select(
        "node", (F.lit(base) + damping * F.coalesce("passed", F.lit(0.0))).alias("score"))
