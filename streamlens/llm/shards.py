"""Search groups of rows that share a key, however large a group is."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_shards(rows: DataFrame, keys: list[str], member: str, link: Callable[[dict[str, np.ndarray]], np.ndarray],
                size: int, details: DataFrame | None = None) -> DataFrame:
    """Links (a, b) between members of the rows that share ``keys``.

    Members are 64-bit integers, once per key.  Shards of one member are left out
    before any Python runs.  A shard of more than ``size`` members is cut into
    parts; every part is visited by all members of its shard, in tasks of their
    own.  Only the part is held in memory; its visitors stream past in groups of about
    ``size``.  Wide columns of a member belong into ``details``, one row per member, which
    is joined only to members that met others.  ``link`` gets the columns of one part
    and of a group of visitors, with ``inner`` marking those that belong to the part, and
    returns for each row the index of the first row that it is joined to.  So a group
    gives at most one link per member, never all pairs.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_n")).filter("_n > 1")
    parts = F.ceil(F.col("_n") / size).cast("int")
    rows = rows.join(sizes, keys).withColumns({
        "_own": F.pmod(F.xxhash64(member), parts).cast("int"),
        "_part": F.explode(F.sequence(F.lit(0), parts - 1))}).drop("_n")
    if details is not None:
        rows = rows.join(details, member)
    rows = rows.withColumn("_visits", F.col("_own") != F.col("_part")).drop("_own")
    order = [*keys, "_part"]

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, part, visitors, waiting = None, [], [], False

        def run() -> np.ndarray:
            pieces = part + visitors
            group = {c: np.concatenate([p[c] for p in pieces]) for c in pieces[0]} if len(pieces) > 1 else pieces[0]
            to = link(group)
            moved = np.flatnonzero(to != np.arange(len(to)))
            return np.stack([group[member][moved], group[member][to[moved]]], axis=1)

        for frame in frames:
            if not len(frame):
                continue
            own = frame[order].to_numpy()
            columns = {c: frame[c].to_numpy() for c in frame.columns if c not in order}
            inner = columns["inner"] = ~columns.pop("_visits")
            cuts = [0, *(np.flatnonzero((own[1:] != own[:-1]).any(axis=1) | (inner[1:] != inner[:-1])) + 1).tolist()]
            found = [np.zeros((0, 2), np.int64)]
            for start, end in zip(cuts, [*cuts[1:], len(frame)]):
                if key is None or (own[start] != key).any():
                    if waiting:
                        found.append(run())
                    key, part, visitors, waiting = own[start], [], [], False
                piece = {c: v[start:end] for c, v in columns.items()}
                if inner[start]:
                    part.append(piece)
                elif part:
                    visitors.append(piece)
                waiting = bool(part)
                if sum(len(v["inner"]) for v in visitors) >= size:
                    found.append(run())
                    visitors, waiting = [], False
            yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])
        if waiting:
            yield pd.DataFrame(run(), columns=["a", "b"])

    return rows.repartition(*order).sortWithinPartitions(*order, "_visits", member).mapInPandas(
        links, "a bigint, b bigint")
