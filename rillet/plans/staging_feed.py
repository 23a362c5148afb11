"""Incremental staging: what each daily load adds to or changes in the staging table.

A load reads only the objects stored since the load before.  Their groups' members are counted and kept as the
staging state, one folder per run, so a group that gets new members is rendered from these counts, without
parsing any object again.  The state is written last: a run that fails leaves it as it was, and the next one
repeats its loads.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import now_literal
from rillet.functions.codec import object_record, to_json_text
from rillet.operators import staging as S
from rillet.session import finished_folders, scratch_path
from rillet.sources import tables

LOAD_HOUR = 23
STAMP = "%Y%m%dT%H%M%S"
FEED_SCHEMA = ("loaded_at timestamp_ntz, change string, name string, artists string, album string, album_id string, "
               "duration_ms bigint, external_url string, artist_ids string, release_date date, track_number bigint, "
               "disc_number bigint, explicit boolean, popularity bigint, uri string")


def load_after(stored_at: str) -> Column:
    """The time of the first daily load at or after an object was stored."""
    same_day = F.to_date(stored_at).cast("timestamp_ntz") + F.expr(f"INTERVAL {LOAD_HOUR} HOURS")
    return F.when(F.col(stored_at) <= same_day, same_day).otherwise(same_day + F.expr("INTERVAL 1 DAY"))


def changes(before: DataFrame | None, members: DataFrame) -> DataFrame:
    """The staged row of every group after each load that changed it, with ``loaded_at`` and ``change``.

    Both inputs hold member counts by load; ``before`` those of earlier runs.  Only the groups in
    ``members`` are looked up there.
    """
    fresh = members.withColumn("fresh", F.lit(True))
    if before is not None:
        touched = members.select("group_key").distinct()
        fresh = fresh.unionByName(before.join(touched, "group_key", "left_semi").withColumn("fresh", F.lit(False)))
    groups = fresh.groupBy("group_key", *S.GROUP_FIELDS).agg(
        F.collect_list(F.struct("loaded_at", "pair", "n")).alias("parts"),
        F.collect_set(F.when(F.col("fresh"), F.col("loaded_at"))).alias("loads"))
    at = F.col("loaded_at")
    each = groups.withColumn("loaded_at", F.explode("loads"))
    is_new = ~F.exists("parts", lambda part: part["loaded_at"] < at)
    # A member without an artists list leaves an existing row as it is.
    differs = F.exists("parts", lambda part: (part["loaded_at"] == at) & part["pair"].isNotNull())
    counted = F.transform(F.filter("parts", lambda part: (part["loaded_at"] <= at) & part["pair"].isNotNull()),
                          lambda part: F.struct(part["pair"].alias("pair"), part["n"].alias("n")))
    rows = (each.where(is_new | differs).withColumn("change", F.when(is_new, "new").otherwise("changed"))
            .withColumn("pairs", S.repeated_pairs(counted)))
    return S.staged_rows(rows, keep=("loaded_at", "change"))


def run_loads(spark: SparkSession, objects: DataFrame, root: str, until: dt.datetime | None = None) -> None:
    """Run all daily loads that are due up to ``until`` (default: all objects) and add them to the state at ``root``."""
    runs = finished_folders(spark, root, "members")
    done = max((dt.datetime.strptime(run.rsplit("/", 1)[-1].split("-")[1], STAMP) for run in runs), default=None)
    due = objects.withColumn("loaded_at", load_after("last_modified"))
    if done is not None:
        due = due.where(F.col("last_modified") > now_literal(done))
    if until is not None:
        due = due.where((F.col("last_modified") <= now_literal(until)) & (F.col("loaded_at") <= now_literal(until)))
    last = due.agg(F.max("loaded_at")).first()[0]
    if last is None:
        return
    run = f"{root}/loads-{last.strftime(STAMP)}-{uuid.uuid4().hex[:8]}"
    records = due.where(F.col("body") != "").select("loaded_at", object_record("body").alias("record"))
    named = S.named_records(S.typed_fields(records, keep=("loaded_at",)))
    members = S.pair_counts(named, ("loaded_at",)).withColumn("group_key", F.md5(to_json_text(F.struct(*S.GROUP_FIELDS))))
    members = members.checkpoint(eager=True)
    before = spark.read.schema(members.schema).parquet(*[f"{path}/members" for path in runs]) if runs else None
    changes(before, members).write.parquet(f"{run}/feed")
    members.write.parquet(f"{run}/members")


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The changes of all finished runs."""
    runs = finished_folders(spark, root, "members")
    if not runs:
        return spark.createDataFrame([], FEED_SCHEMA)
    return spark.read.schema(FEED_SCHEMA).parquet(*[f"{path}/feed" for path in runs])


def staging_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catch up on the daily loads of all landed objects; what each of them added to or changed in the staging table."""
    root = scratch_path(spark, "staging")
    run_loads(spark, tables.read_landed_objects(spark, base_dir), root)
    return read_feed(spark, root)
