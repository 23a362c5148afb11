"""Upkeep of the stored songs, and reports across the stages of the ingestion."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions import key_from_path, normalize_release_date, now_literal, to_json_text
from rillet.operators import staging
from rillet.operators.merge import changed, matched_pairs, merge_songs
from rillet.operators.pages import FLAT_SONG_PATHS, OK, explode_items, flat_song_columns, is_available, item_arrays
from rillet.operators.records import unbatch, with_keys
from rillet.plans.load import DEFAULT_NOW, load_songs, working_table
from rillet.plans.produce import available_items
from rillet.session import finished_folders, scratch_path, write_once
from rillet.sources import song_table, tables
from rillet.sources.tables import SONG_DATA_COLUMNS, SONG_TABLE_SCHEMA


# ---------------------------------------------------------------- upkeep

def one_row_per_song(songs: DataFrame) -> DataFrame:
    """Of rows that mean the same song, keep the one stamped last.

    Rows with a uri are the same song if the uri is.  Rows without one must agree in all other data
    columns.  Ties in the stamp go to the larger values, compared in column order, nulls lowest.
    """
    values = [c for c in SONG_DATA_COLUMNS if c != "uri"]
    alike = F.when(F.col("uri").isNull(), F.struct(*values))
    newest = F.max(F.struct("updated_at", *values))
    return (songs.groupBy("uri", alike.alias("alike")).agg(newest.alias("row"))
            .select(*[F.col(f"row.{c}") for c in values], "uri", "row.updated_at"))


def repair_song_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the song table with one row per song, and return it as read afterwards."""
    table, root = working_table(spark, base_dir)
    song_table.publish_snapshot(spark, table, one_row_per_song(spark.table(table)), root)
    return spark.table(table)


def newest_songs(pages: DataFrame, uris: DataFrame) -> DataFrame:
    """The song table's data columns for each listed uri, from the latest reply that holds a named track with it.

    Ties go to the largest playlist id, page and place in the page.
    """
    order = ["fetched_at", "playlist_id", "page_no"]
    items = explode_items(pages.where((F.col("status") == OK) & F.col("items").isNotNull())
                          .select(*order, item_arrays(FLAT_SONG_PATHS).alias("items")), order)
    songs = (items.where(is_available(F.col("id")) & F.col("name").isNotNull()).join(uris, "uri", "left_semi")
             .groupBy("uri").agg(F.max_by(F.struct(*flat_song_columns()), F.struct(*order, "item_pos")).alias("song"))
             .select("song.*"))
    shaped = {"artists": to_json_text("artists"), "artist_ids": to_json_text("artist_ids"),
              "release_date": normalize_release_date("release_date")}
    return songs.select(*[shaped.get(c, F.col(c)).alias(c) for c in SONG_DATA_COLUMNS])


def refresh_song_table(spark: SparkSession, base_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Bring stale rows up to the newest playlist replies, publish the table and return it as read afterwards.

    Landed objects are never rewritten, so the load alone would keep a song's first values.
    """
    table, root = working_table(spark, base_dir)
    songs = spark.table(table)
    newest = newest_songs(tables.read_pages(spark, base_dir), songs.select("uri"))
    merged = merge_songs(songs, newest, now).where("outcome <> 'inserted'")
    song_table.publish_snapshot(spark, table, merged.select(*SONG_TABLE_SCHEMA.names), root)
    return spark.table(table)


VERSION_SCHEMA = T.StructType([*SONG_TABLE_SCHEMA.fields[:-1], T.StructField("valid_from", T.TimestampNTZType()),
                               T.StructField("valid_to", T.TimestampNTZType())])


def load_with_history(spark: SparkSession, objects: DataFrame, table: str, root: str, history: str, now) -> None:
    """Run the song table load and keep the rows that it overwrites in the folder ``history``.

    Only ended versions are stored: the open ones are the song table itself.  They are written before the
    load, under the name of the snapshot that it replaces, and count from the moment the table leaves that
    snapshot.  A run may therefore stop anywhere: either both changes hold or none.
    """
    staged = staging.stage(objects).checkpoint(eager=True)
    ended = (matched_pairs(spark.table(table), staged).where(changed())
             .select("t.*", now_literal(now).alias("valid_to")).withColumnRenamed("updated_at", "valid_from"))
    attempt = f"{_snapshot_name(spark, table)}~{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    ended.write.parquet(f"{history}/{attempt}/ended")
    load_songs(spark, None, table, root, now, staged=staged)


def _snapshot_name(spark: SparkSession, table: str) -> str:
    return song_table.table_location(spark, table).rstrip("/").rsplit("/", 1)[-1]


def song_versions(spark: SparkSession, table: str, history: str) -> DataFrame:
    """Every version of every song: ended ones from the history, open ones from the song table."""
    current = spark.table(table).withColumnRenamed("updated_at", "valid_from").withColumn(
        "valid_to", F.lit(None).cast("timestamp_ntz"))
    # Of several attempts to replace one snapshot, the last one did.
    replaced = {folder.rsplit("/", 1)[-1].split("~")[0]: folder for folder in finished_folders(spark, history, "ended")}
    replaced.pop(_snapshot_name(spark, table), None)
    if replaced:
        ended = spark.read.schema(VERSION_SCHEMA).parquet(*[f"{folder}/ended" for folder in replaced.values()])
        current = current.unionByName(ended)
    return current.select(*VERSION_SCHEMA.names)


def song_change_history(spark: SparkSession, base_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Load the song table and return every version of its songs with the time it was valid."""
    table, root = working_table(spark, base_dir)
    load_with_history(spark, tables.read_landed_objects(spark, base_dir), table, root, f"{root}-history", now)
    return song_versions(spark, table, f"{root}-history")


@dataclass
class CompactedStore:
    """The rewritten store, and ``path, key, kept_path`` of every object folded away."""

    objects: DataFrame
    folded: DataFrame


def compact_store(spark: SparkSession, objects: DataFrame, root: str) -> CompactedStore:
    """Write a landing store with one object per key under ``root``: the first one stored that has a body.

    A repeated row of the object that stays is counted in ``folded`` but has no other path to report.
    """
    keyed = objects.withColumn("key", key_from_path("path"))
    age = F.struct(F.coalesce(F.col("body") == "", F.lit(False)), "last_modified", "path", "body", "size")
    first = (keyed.groupBy("key").agg(F.min(age).alias("first"), (F.count("*") - 1).alias("folded"))
             .select("key", "first.path", "first.body", "first.size", "first.last_modified", "folded"))
    first.write.parquet(f"{root}/objects")
    kept = spark.read.schema(first.schema).parquet(f"{root}/objects")
    folded = (keyed.select("key", "path").join(kept.where("folded > 0").select("key", F.col("path").alias("kept_path")), "key")
              .where("path <> kept_path"))
    folded.write.parquet(f"{root}/folded")
    return CompactedStore(kept, spark.read.schema(folded.schema).parquet(f"{root}/folded"))


def landing_store_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing store with one object per song key, and how many others each one replaces."""
    return compact_store(spark, tables.read_landed_objects(spark, base_dir), scratch_path(spark, "compacted")).objects


def restore_records(objects: DataFrame, pages: DataFrame) -> DataFrame:
    """``path, key, record`` for every object of a key without any stored body.

    The record is the song as JSON from the latest reply that holds an available track with this key, or NULL.
    Ties go to the largest playlist id, page and place in the page.
    """
    keyed = objects.select("path", key_from_path("path").alias("key"), "body")
    empty = F.every(F.coalesce(F.col("body") == "", F.lit(False)))
    broken = keyed.groupBy("key").agg(empty.alias("empty"), F.collect_list("path").alias("paths")).where("empty").drop("empty")
    order = ["fetched_at", "playlist_id", "page_no"]
    items = explode_items(pages.where((F.col("status") == OK) & F.col("items").isNotNull())
                          .select(*order, item_arrays(FLAT_SONG_PATHS).alias("items")), order)
    found = (items.where(is_available(F.col("id"))).withColumn("key", F.substring_index("uri", ":", -1))
             .join(broken.select("key"), "key", "left_semi")
             .select("key", *order, "item_pos", to_json_text(F.struct(*flat_song_columns())).alias("record"))
             .groupBy("key").agg(F.max(F.struct(*order, "item_pos", "record"))["record"].alias("record")))
    return broken.join(found, "key", "left").select(F.explode("paths").alias("path"), "key", "record")


def restore_store(spark: SparkSession, objects: DataFrame, pages: DataFrame, root: str, now=DEFAULT_NOW) -> DataFrame:
    """Write the landing store with its empty objects refilled under ``root``; the restored rows as stored.

    All other objects, and those no reply can restore, are written as they are.
    """
    restored = write_once(restore_records(objects, pages), "restored-objects")
    filled = F.col("record").isNotNull()
    body = F.coalesce("record", "body")
    fresh = restored.where(filled).select("path", "record").distinct()
    (objects.join(fresh, "path", "left")
     .select("path", body.alias("body"), F.when(filled, F.octet_length(body).cast("bigint")).otherwise(F.col("size")).alias("size"),
             F.when(filled, now_literal(now)).otherwise(F.col("last_modified")).alias("last_modified"))
     .write.parquet(f"{root}/objects"))
    return restored


def restore_empty_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refill landed objects that interrupted uploads left empty; what was written to each of them."""
    return restore_store(spark, tables.read_landed_objects(spark, base_dir), tables.read_pages(spark, base_dir),
                         scratch_path(spark, "restored"))


# ---------------------------------------------------------------- reports

def snapshot_counts(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Playlists that a log holds whole, and how often each track is in every playlist's latest replies."""
    latest = (pages.groupBy("playlist_id", "url")
              .agg(F.max(F.when(F.col("status") == OK, F.col("fetched_at"))).alias("fetched_at")))
    whole = latest.groupBy("playlist_id").agg(F.every(F.col("fetched_at").isNotNull()).alias("whole")).where("whole")
    # Rows are numbered as they are read, so that a repeated task numbers them alike.
    replies = (pages.where(F.col("status") == OK)
               .select("playlist_id", "url", "fetched_at", F.col("items.track.id").alias("ids"),
                       F.monotonically_increasing_id().alias("reply"))
               .join(latest, ["playlist_id", "url", "fetched_at"], "left_semi"))
    # Replies of one address may tie; each track then counts as in the reply that has it most often.
    per_reply = (replies.select("playlist_id", "url", "reply", F.explode("ids").alias("track_id"))
                 .where(is_available(F.col("track_id")))
                 .groupBy("playlist_id", "url", "reply", "track_id").agg(F.count("*").alias("copies")))
    counts = per_reply.groupBy("playlist_id", "url", "track_id").agg(F.max("copies").alias("copies"))
    return whole.select("playlist_id"), counts.select("playlist_id", "track_id", "copies")


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Tracks that a playlist holds more or less often in the later of two page logs.

    Only playlists that both logs hold whole are compared; a track that moved gives no row.
    """
    (whole_before, old), (whole_after, new) = snapshot_counts(before), snapshot_counts(after)
    both = whole_before.join(whole_after, "playlist_id", "left_semi")
    change = (old.withColumn("copies", -F.col("copies")).unionByName(new).join(both, "playlist_id", "left_semi")
              .groupBy("playlist_id", "track_id").agg(F.sum("copies").alias("more")).where("more <> 0"))
    return change.select("playlist_id", "track_id", F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"),
                         F.abs("more").alias("copies"))


def playlist_snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per playlist, the tracks added or removed between two nights' fetches of its pages."""
    return snapshot_changes(tables.read_pages(spark, base_dir), tables.read_table(spark, base_dir, "playlist_refetches"))


def trace_song_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each song key got from playlist to song table, and why it is not loaded."""
    pages = tables.read_pages(spark, base_dir).where(F.col("status") == OK)
    objects = tables.read_landed_objects(spark, base_dir)
    records = with_keys(unbatch(tables.read_messages(spark, base_dir)))
    songs = tables.read_song_table(spark, base_dir)
    filled = F.coalesce(F.col("body") != "", F.lit(False))
    named = filled & F.get_json_object("body", "$.name").isNotNull()
    seen = [
        (pages.select(F.explode("items.track.id").alias("key")), "in_pages"),
        (records.select("key"), "in_topic"),
        (objects.select(key_from_path("path").alias("key"), filled.alias("filled"), named.alias("named")), "in_store"),
        (songs.select(F.substring_index("uri", ":", -1).alias("key")), "in_table"),
    ]
    flags = ["in_pages", "in_topic", "in_store", "in_table", "filled", "named"]
    rows = None
    for keys, place in seen:
        part = keys.select("key", *[F.lit(True).alias(f) if f == place else F.col(f) if f in keys.columns
                                    else F.lit(False).alias(f) for f in flags])
        rows = part if rows is None else rows.unionByName(part)
    status = (F.when(F.col("in_table"), "loaded").when(F.col("in_store") & ~F.col("filled"), "unreadable")
              .when(F.col("in_store") & ~F.col("named"), "unnamed").when(F.col("in_store"), "landed")
              .when(F.col("in_topic"), "sent").otherwise("listed"))
    return (rows.where("key <> ''").groupBy("key").agg(*[F.max(f).alias(f) for f in flags])
            .select("key", *flags[:4], status.alias("status")))


def market_decade_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the playlists of each market hold, by release decade, with totals per market and overall.

    Items are first reduced to one row per playlist, track and decade, which the three levels share.
    """
    items = available_items(tables.read_pages(spark, base_dir),
                            {"track_id": "track.id", "released": "track.album.release_date",
                             "popularity": "track.popularity"})
    year = F.when(F.col("released").rlike("^[0-9]{4}"), F.substring("released", 1, 4).cast("int"))
    per_track = (items.groupBy("playlist_id", "track_id", (year - year % 10).alias("decade"))
                 .agg(F.count("*").alias("n"), F.sum("popularity").alias("total"), F.count("popularity").alias("rated")))
    markets = tables.read_playlists(spark, base_dir).groupBy("playlist_id").agg(F.max("market").alias("market"))
    rows = per_track.join(markets, "playlist_id", "left")
    market, decade = F.col("market"), F.col("decade")
    report = rows.groupingSets([[market, decade], [market], []], market, decade).agg(
        F.grouping_id().alias("level"), F.count_distinct("playlist_id").alias("playlists"),
        F.count_distinct("track_id").alias("tracks"), F.sum("n").alias("items"),
        (F.sum("total") / F.sum("rated")).alias("mean_popularity"))
    level = F.when(F.col("level") == 0, "decade").when(F.col("level") == 1, "market").otherwise("all")
    return report.select(level.alias("level"), "market", "decade", "playlists", "tracks", "items", "mean_popularity")
