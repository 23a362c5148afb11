"""The land stage: topic messages to one stored object per new song key.

Every message value is unbatched into records with their arrival position
``(partition, offset, pos)``.  A record's key is the last ``:`` segment of its
uri; records without a usable key are set aside with a reason.  Among the
remaining records of a key only the first arrival lands, and only when the
landing store lacks the key, so fan-out copies and resent songs never land
twice and a stored object is never rewritten.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


from rillet.functions import (field_absent, field_is_fraction, field_is_json_string, field_json_null,
                              key_from_path, key_from_uri, now_literal, object_location, playlist_first_url,
                              record_array, variant_json)
from rillet.operators import records as R
from rillet.operators.pages import SONG_FIELDS
from rillet.session import scratch_path
from rillet.sources import landing, tables, topic

SONG_GROUP = "songs-lander"
SONG_TOPIC = "songs-feed"


# ---------------------------------------------------------------- landing store keys

def list_landed_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed object with the song key its name carries (empty bodies included)."""
    objects = tables.read_landed_objects(spark, base_dir)
    return objects.select("path", key_from_path("path").alias("key"))


def keys_from_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """The song key derived from every landed object path."""
    return list_landed_keys(spark, base_dir)


def distinct_landed_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The set of distinct song keys present in the landing store."""
    return R.landed_keys(tables.read_landed_objects(spark, base_dir))


# ---------------------------------------------------------------- records

def decode_message_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per message: how many records its value holds and how many distinct usable keys."""
    msgs = tables.read_messages(spark, base_dir)
    arr = record_array("value")
    keys = F.transform(arr, lambda rec: key_from_uri(F.variant_get(rec, "$.uri", "string")))
    return msgs.select("partition", "offset", F.size(arr).cast("int").alias("n_records"),
                       F.size(F.array_distinct(F.filter(keys, lambda k: k != ""))).cast("int").alias("n_distinct_keys"))


def unbatch_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message split into its records, keeping arrival position; records as JSON text."""
    recs = R.unbatch(tables.read_messages(spark, base_dir))
    return recs.select("partition", "offset", F.col("pos").cast("int"), variant_json("record").alias("record"))


def keyed_records(messages: DataFrame) -> DataFrame:
    return R.with_keys(R.unbatch(messages))


def keys_from_uris(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing key derived from the uri of every record in the topic."""
    recs = keyed_records(tables.read_messages(spark, base_dir))
    return recs.select("partition", "offset", F.col("pos").cast("int"), "uri", "key")


def reject_keyless_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record with its key and the reason it is rejected (NULL when it is kept)."""
    recs = keyed_records(tables.read_messages(spark, base_dir))
    return recs.select("partition", "offset", F.col("pos").cast("int"), "key", "reason")


def first_arrival_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each key missing from the store, its first arrival by ``(partition, offset, pos)``."""
    recs = keyed_records(tables.read_messages(spark, base_dir))
    known = R.landed_keys(tables.read_landed_objects(spark, base_dir))
    return R.first_arrivals(recs, known).select("key", "partition", "offset", F.col("pos").cast("int"))


# ---------------------------------------------------------------- landing job

@dataclass
class LandResult:
    """What one landing run did.

    ``landed``: ``key, partition, offset, pos, record`` per new key.
    ``rejected``: keyless records with ``partition, offset, pos, reason``.
    ``outcomes``: per message ``written`` and ``duplicate``.
    """

    landed: DataFrame
    rejected: DataFrame
    outcomes: DataFrame


def land(spark: SparkSession, messages: DataFrame, store: DataFrame, store_path: str,
         rejected_path: str | None = None, commit_path: str | None = None, group: str = SONG_GROUP,
         topic_name: str = SONG_TOPIC, landed_at: dt.datetime | None = None) -> LandResult:
    """Land every new song key of ``messages`` into the table-layout store at ``store_path``.

    The new keys are computed once against the store as read before the run
    and checkpointed, so the counts cannot be recomputed against the rows this
    run adds.  The store is appended to first; only then are the rejected
    records written and the group's next offsets committed.
    """
    recs = R.with_keys(R.unbatch(messages))
    known = R.landed_keys(store)
    landed = R.first_arrivals(recs, known).checkpoint(eager=True)
    landing.append_store_rows(landed, store_path, landed_at)
    rejected = (recs.where(F.col("reason").isNotNull())
                .select("partition", "offset", "pos", "reason", variant_json("record").alias("record")))
    if rejected_path:
        rejected.write.mode("append").parquet(rejected_path)
    if commit_path:
        commit_offsets(messages, commit_path, group, topic_name)
    outcomes = R.message_outcomes(messages, recs, landed)
    return LandResult(landed=landed, rejected=rejected, outcomes=outcomes)


def commit_offsets(messages: DataFrame, commit_path: str, group: str, topic_name: str,
                   committed_at: dt.datetime | None = None) -> None:
    """Append the group's next offset (last read + 1) per partition to a commit log."""
    when = committed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    (messages.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset"))
     .select(F.lit(group).alias("group_id"), F.lit(topic_name).alias("topic"), "partition", "committed_offset",
             now_literal(when).alias("committed_at"), F.lit(None).cast("string").alias("metadata"))
     .write.mode("append").parquet(commit_path))


def land_new_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every message of the topic into a copy-free extension of the store; one row per landed key."""
    root = scratch_path(spark, "land")
    result = land(spark, tables.read_messages(spark, base_dir), tables.read_landed_objects(spark, base_dir),
                  f"{root}/store", f"{root}/rejected", f"{root}/commits")
    return result.landed.select("key", "partition", "offset", F.col("pos").cast("int"), "record")


def landing_stats_per_message(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per message: songs newly landed and whether any keyed record did not land; plus the run total."""
    msgs = tables.read_messages(spark, base_dir)
    recs = R.with_keys(R.unbatch(msgs))
    winners = R.first_arrivals(recs, R.landed_keys(tables.read_landed_objects(spark, base_dir)))
    outcomes = R.message_outcomes(msgs, recs, winners).checkpoint(eager=True)
    total = outcomes.agg(F.sum("written")).first()[0] or 0
    return outcomes.withColumn("total_written", F.lit(int(total)).cast("bigint"))


def object_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing object names for keyed records and first page addresses for playlists."""
    recs = keyed_records(tables.read_messages(spark, base_dir)).where(F.col("key") != "")
    objects = recs.select(F.lit("object").alias("kind"), F.col("key").alias("subject"),
                          object_location(F.col("key")).alias("location"))
    lists = tables.read_playlists(spark, base_dir).select(
        F.lit("playlist").alias("kind"), F.col("playlist_id").alias("subject"),
        playlist_first_url(F.col("playlist_id")).alias("location"))
    return objects.unionByName(lists)


# ---------------------------------------------------------------- topic positions

def resume_after_stop(spark: SparkSession, base_dir: str, group: str = SONG_GROUP,
                      topic_name: str = SONG_TOPIC) -> DataFrame:
    """Messages the group still has to read after a stop, from its latest commit per partition."""
    pending = topic.pending_messages(tables.read_messages(spark, base_dir), tables.read_commits(spark, base_dir),
                                     group, topic_name)
    return pending.select("partition", "offset", "timestamp")


def topic_lag(spark: SparkSession, base_dir: str, topic_name: str = SONG_TOPIC) -> DataFrame:
    """Per group and partition: committed position, end of the log and unread messages.

    Every message is counted once, by how many committed positions of its
    partition it has passed; a group's unread messages are then sums of these
    counts.  Only the positions, at most one per group and partition, are broadcast.
    """
    msgs = tables.read_messages(spark, base_dir).select("partition", "offset")
    commits = tables.read_commits(spark, base_dir).where(F.col("topic") == topic_name)
    latest = (commits.groupBy("group_id", "partition")
              .agg(F.max_by(F.col("committed_offset"), F.struct("committed_at", "committed_offset")).alias("committed")))
    marks = latest.groupBy("partition").agg(F.sort_array(F.collect_set("committed")).alias("marks"))
    passed = F.size(F.filter("marks", lambda mark: mark <= F.col("offset")))
    counts = (msgs.join(F.broadcast(marks), "partition", "left")
              .withColumn("marks", F.coalesce("marks", F.array().cast("array<bigint>"))).groupBy("partition", "marks", passed.alias("passed"))
              .agg(F.count("*").alias("n"), F.max("offset").alias("last")))
    parts = counts.groupBy("partition", "marks").agg(
        (F.max("last") + 1).alias("end_offset"), F.collect_list(F.struct("passed", "n")).alias("counts"))
    groups = commits.select(F.collect_set("group_id")).scalar()
    place = F.coalesce(F.array_position("marks", F.col("committed")), F.lit(0))
    unread = F.aggregate(F.filter("counts", lambda c: c["passed"] >= place), F.lit(0).cast("bigint"),
                         lambda total, c: total + c["n"])
    return (parts.withColumn("groups", groups).withColumn("group_id", F.explode("groups"))
            .join(latest, ["group_id", "partition"], "left")
            .select("group_id", "partition", F.col("committed").cast("bigint"), F.col("end_offset").cast("bigint"),
                    unread.alias("pending")))


# ---------------------------------------------------------------- topic profiles

def fanout_amplification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct message value: how many copies were sent, its record count and first position."""
    msgs = tables.read_messages(spark, base_dir)
    grouped = (msgs.groupBy("value")
               .agg(F.count("*").alias("copies"), F.min(F.struct("partition", "offset")).alias("first")))
    return grouped.select(F.col("copies").cast("bigint"), F.size(record_array("value")).cast("int").alias("n_records"),
                          F.col("first.partition").alias("first_partition"),
                          F.col("first.offset").alias("first_offset"))


def late_messages(spark: SparkSession, base_dir: str, tolerance_seconds: int = 60,
                  block_offsets: int = 1 << 16) -> DataFrame:
    """Messages older than an earlier message of their partition by more than ``tolerance_seconds``.

    The running maximum of earlier timestamps is computed per partition
    without one window over a whole partition: offsets are cut into blocks,
    each block's maximum is carried forward over the (few) blocks of a
    partition, and the in-block running maximum runs over one block.
    """
    msgs = (tables.read_messages(spark, base_dir).select("partition", "offset", "timestamp")
            .withColumn("_block", F.floor(F.col("offset") / block_offsets)))
    before = Window.unboundedPreceding
    block_max = msgs.groupBy("partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    carried = block_max.select("partition", "_block", F.max("_bmax").over(
        Window.partitionBy("partition").orderBy("_block").rowsBetween(before, -1)).alias("_prev"))
    inside = F.max("timestamp").over(Window.partitionBy("partition", "_block").orderBy("offset").rowsBetween(before, -1))
    running = (msgs.withColumn("_in", inside).join(carried, ["partition", "_block"])
               .withColumn("running_max", F.greatest("_in", "_prev")))
    behind = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("running_max"))
    return (running.where(F.col("running_max").isNotNull() & (behind > tolerance_seconds * 1_000_000))
            .withColumn("lateness_seconds", F.floor(behind / 1_000_000).cast("bigint"))
            .select("partition", "offset", "timestamp", "lateness_seconds"))


NUMBER_FIELDS = ["duration_ms", "track_number", "disc_number", "popularity"]
DEFECT_KINDS = ["uri_absent", "uri_null", "key_empty", "uri_no_colon", "name_absent", "name_null",
                "number_as_text", "number_fraction", "extra_fields"]


def record_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count topic records per defect kind; kinds without records appear with 0."""
    recs = R.unbatch(tables.read_messages(spark, base_dir))
    uri = F.variant_get(F.col("record"), "$.uri", "string")
    present = ~field_absent("record", "uri") & ~field_json_null("record", "uri")
    fields = F.json_object_keys(F.to_json(F.col("record")))
    flags = {
        "uri_absent": field_absent("record", "uri"),
        "uri_null": field_json_null("record", "uri"),
        "key_empty": present & (key_from_uri(uri) == ""),
        "uri_no_colon": present & ~uri.contains(":"),
        "name_absent": field_absent("record", "name"),
        "name_null": field_json_null("record", "name"),
        "number_as_text": _any([field_is_json_string("record", f) for f in NUMBER_FIELDS]),
        "number_fraction": _any([field_is_fraction("record", f) for f in NUMBER_FIELDS]),
        "extra_fields": F.coalesce(F.size(F.array_except(fields, F.array(*[F.lit(f) for f in SONG_FIELDS]))) > 0,
                                   F.lit(False)),
    }
    counts = recs.agg(*[F.count_if(flags[k]).alias(k) for k in DEFECT_KINDS])
    stacked = ", ".join(f"'{k}', `{k}`" for k in DEFECT_KINDS)
    return counts.selectExpr(f"stack({len(DEFECT_KINDS)}, {stacked}) as (defect, records)").select(
        "defect", F.col("records").cast("bigint"))


def _any(conds):
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out
