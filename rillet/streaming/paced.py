"""Emitting produced song batches as a rate-limited stream.

The produced batches are ranked once into a queue by ``(playlist_id,
batch_no)``.  A ``rate-micro-batch`` source yields exactly ``per_trigger``
sequence numbers per micro-batch (1 by default), and each micro-batch emits
the queued batches with those numbers; with a processing-time trigger of ten
seconds that is at most one batch every ten seconds.  The source's offsets
live in the checkpoint, so a restarted run continues with the next number and
never emits a batch twice.  The run stops once the last queued batch was
emitted.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.plans.produce import song_batches
from rillet.session import scratch_path
from rillet.sources import tables
from rillet.streaming.common import read_batches, write_batch

PREFIX_CHARS = 2


def queue_order(batches: DataFrame) -> DataFrame:
    """Add ``emit_seq`` (1-based) in ``(playlist_id, batch_no)`` order without a global window.

    Playlists are cut into blocks by the first characters of their id (block
    order is id order), batch counts are summed per block, a running total
    runs over the blocks, and the remaining windows stay inside one block.
    """
    before = Window.unboundedPreceding
    per_playlist = (batches.groupBy("playlist_id").agg(F.count("*").alias("_n"))
                    .withColumn("_block", F.substring("playlist_id", 1, PREFIX_CHARS)))
    block_offset = (per_playlist.groupBy("_block").agg(F.sum("_n").alias("_bn"))
                    .select("_block", F.coalesce(F.sum("_bn").over(Window.orderBy("_block").rowsBetween(before, -1)),
                                                 F.lit(0)).alias("_boff")))
    playlist_offset = (per_playlist
                       .withColumn("_in", F.coalesce(F.sum("_n").over(
                           Window.partitionBy("_block").orderBy("playlist_id").rowsBetween(before, -1)), F.lit(0)))
                       .join(block_offset, "_block")
                       .select("playlist_id", (F.col("_boff") + F.col("_in")).alias("_off")))
    return (batches.join(playlist_offset, "playlist_id")
            .withColumn("emit_seq", (F.col("_off") + F.col("batch_no")).cast("bigint")).drop("_off"))


class PacedEmit:
    """``foreachBatch`` handler emitting the queued batches whose number came up.

    The queue is stored range-partitioned and sorted by ``emit_seq``, so the
    lookup of a micro-batch's numbers is a range filter that Parquet
    statistics answer without scanning the queue.
    """

    def __init__(self, queue: DataFrame, out_root: str, total: int):
        self.queue, self.out_root, self.total = queue, out_root, total
        self.done = threading.Event()

    def __call__(self, ticks: DataFrame, batch_id: int) -> None:
        low, high = ticks.agg(F.min("value"), F.max("value")).first()
        if low is None:
            return
        due = self.queue.where(F.col("emit_seq").between(low + 1, high + 1))
        write_batch(due.select("emit_seq", "playlist_id", "batch_no", "n_songs"), self.out_root, batch_id)
        if high + 1 >= self.total:
            self.done.set()


def paced_stream(spark: SparkSession, batches: DataFrame, work_root: str, interval: str = "10 seconds",
                 per_trigger: int = 1, stop_after: int | None = None) -> None:
    """Emit ``batches`` (``playlist_id, batch_no, n_songs``) at ``per_trigger`` per trigger until all are out.

    ``stop_after`` ends the run early after that many micro-batches, as a
    stop would; a later call with the same ``work_root`` continues.
    """
    queue_path = f"{work_root}/queue"
    if not _exists(spark, queue_path):
        ranked = queue_order(batches.select("playlist_id", "batch_no", "n_songs"))
        (ranked.repartitionByRange("emit_seq").sortWithinPartitions("emit_seq")
         .write.mode("overwrite").parquet(queue_path))
    queue = spark.read.parquet(queue_path)
    total = queue.count()
    if total == 0:
        return
    handler = PacedEmit(queue, f"{work_root}/emitted", total)
    ticks = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(per_trigger))
             .option("numPartitions", "1").load())
    query = (ticks.writeStream.foreachBatch(handler).option("checkpointLocation", f"{work_root}/checkpoint")
             .trigger(processingTime=interval).start())
    seen = 0
    try:
        while not handler.done.is_set():
            if query.exception() is not None:
                raise query.exception()
            progress = query.lastProgress
            seen = progress["batchId"] + 1 if progress else seen
            if stop_after is not None and seen >= stop_after:
                break
            handler.done.wait(0.05)
    finally:
        query.stop()


def _exists(spark: SparkSession, path: str) -> bool:
    from rillet.sources.song_table import path_exists
    return path_exists(spark, path)


def emitted(spark: SparkSession, work_root: str) -> DataFrame:
    out = read_batches(spark, f"{work_root}/emitted",
                       "emit_seq bigint, playlist_id string, batch_no int, n_songs int, batch_id bigint")
    return out.select("emit_seq", "playlist_id", "batch_no", "n_songs")


def paced_batch_stream(spark: SparkSession, base_dir: str, interval: str = "10 seconds") -> DataFrame:
    """Emit the produced batches one per trigger, in playlist and batch order; every emitted batch."""
    root = scratch_path(spark, "paced")
    batches = song_batches(tables.read_pages(spark, base_dir), tables.read_landed_objects(spark, base_dir))
    paced_stream(spark, batches, root, interval)
    return emitted(spark, root)
