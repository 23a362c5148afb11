"""Following the song topic live: what arrives per ten minutes.

Every micro-batch adds its counts per window and song key to a folder of its own, which a replay
replaces.  The figures are sums over these folders, so late messages count in their own window, and
the result depends neither on arrival order nor on how the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.records import unbatch, with_keys
from rillet.session import scratch_path
from rillet.sources import tables, topic
from rillet.streaming.common import read_batches, run_until_drained, write_batch

WINDOW = "10 minutes"
COUNTS_SCHEMA = "window_start timestamp_ntz, key string, messages bigint, records bigint, batch_id bigint"


def window_counts(messages: DataFrame) -> DataFrame:
    """``window_start, key, messages, records`` of one micro-batch; messages are counted under the key ``''``."""
    start = F.window("timestamp", WINDOW)["start"].alias("window_start")
    records = with_keys(unbatch(messages, ("timestamp",))).select(start, "key", F.lit(0).alias("messages"),
                                                                  F.lit(1).alias("records"))
    arrived = messages.select(start, F.lit("").alias("key"), F.lit(1).alias("messages"), F.lit(0).alias("records"))
    return (records.unionByName(arrived).groupBy("window_start", "key")
            .agg(F.sum("messages").alias("messages"), F.sum("records").alias("records")))


def follow_topic(spark: SparkSession, topic_path: str, work_root: str, max_files_per_trigger: int | None = None) -> None:
    """Count what the topic holds now; a later call with the same ``work_root`` goes on from there."""
    run_until_drained(topic.read_topic_stream(spark, topic_path, max_files_per_trigger),
                      lambda messages, batch_id: write_batch(window_counts(messages), f"{work_root}/counts", batch_id),
                      f"{work_root}/checkpoint")


def current_activity(spark: SparkSession, work_root: str) -> DataFrame:
    """Messages, records and distinct songs per window so far; may be read while the stream runs."""
    counts = read_batches(spark, f"{work_root}/counts", COUNTS_SCHEMA)
    return counts.groupBy("window_start").agg(
        F.sum("messages").alias("messages"), F.sum("records").alias("records"),
        F.count_distinct(F.when(F.col("key") != "", F.col("key"))).alias("songs"))


def stream_topic_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the whole topic as a stream; messages, records and distinct songs per ten minutes."""
    root = scratch_path(spark, "topic-activity")
    follow_topic(spark, tables.table_path(base_dir, "topic_messages"), root)
    return current_activity(spark, root)
