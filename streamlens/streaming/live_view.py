"""A SQL-queryable table of the current top tags, replaced as windows close.

The windowed tag counts run in append mode behind a watermark, so each
window reaches the sink once, complete.  Every micro-batch ranks the newest
closed window it received and replaces the published view with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.ranking import top_k_per_group
from streamlens.streaming.sinks import publish_view, to_batch_folders


def window_tag_counts(tags: DataFrame, ts: str = "received_at", length: str = "20 minutes",
                      slide: str = "10 minutes", delay: str = "1 minute") -> DataFrame:
    """Streaming tag counts per sliding window, emitted once per closed window."""
    win = F.window(ts, length, slide)
    return (tags.withWatermark(ts, delay).groupBy(win.alias("_w"), "tag")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "tag", "n"))


def start_trending(tags: DataFrame, path: str, checkpoint: str, k: int = 10, **window_args):
    """A writer ranking the top ``k`` tags of every window as it closes.

    Streams cannot rank with window functions, so the counts run in append
    mode (each closed window arrives once, complete) and each micro-batch is
    ranked as a table and written to its own batch folder.
    """
    def rank(batch: DataFrame) -> DataFrame:
        ranked = top_k_per_group(batch, ["window_start"], [F.col("n").desc(), F.col("tag").asc()], k)
        return ranked.select("window_start", F.col("rank").cast("int"), "tag", "n")

    return to_batch_folders(window_tag_counts(tags, **window_args), path, checkpoint,
                            transform=rank)


def start_live_view(tags: DataFrame, view: str, path: str, checkpoint: str, k: int = 10,
                    **window_args):
    """A writer keeping ``global_temp.<view>`` at the top ``k`` tags of the latest window."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.max("window_start")).first()[0]
        if latest is None:
            return
        ranked = top_k_per_group(batch.where(F.col("window_start") == latest), ["window_start"],
                                 [F.col("n").desc(), F.col("tag").asc()], k)
        publish_view(ranked.select("window_start", F.col("rank").cast("int"), "tag", "n"),
                     f"{path}/batch_id={batch_id}", view)

    return (window_tag_counts(tags, **window_args).writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint).foreachBatch(publish))
