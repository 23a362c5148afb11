"""The produce stage: logged playlist pages to ordered batches of new songs.

Per playlist the chain of latest replies is walked from page 0 along
``next`` (see :mod:`rillet.operators.walk`), available tracks are flattened
into song records, songs whose id is already a landed key are dropped
(repeats kept), and the rest are numbered in walk order and packed ten to a
batch.  Each batch becomes one message: the UTF-8 JSON array of its songs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions import to_json_bytes, utf8_text
from rillet.operators import batching, walk
from rillet.operators.pages import (FLAT_SONG_PATHS, distinct_ok_replies, explode_items, filter_available,
                                    flat_song_columns, is_available, song_struct)
from rillet.operators.records import landed_keys
from rillet.session import scratch_path, write_once
from rillet.sources import tables, topic


# ---------------------------------------------------------------- page items

def page_items(pages: DataFrame) -> DataFrame:
    """One row per item of every distinct status-200 reply, with the track's id and uri."""
    replies = distinct_ok_replies(pages, {"added_at": "added_at", "track_id": "track.id",
                                          "track_uri": "track.uri"})
    return explode_items(replies, ["playlist_id", "page_no", "fetched_at"])


def available_items(pages: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """Items of distinct status-200 replies whose track exists with a non-empty id."""
    fields = fields or {"track_id": "track.id"}
    replies = distinct_ok_replies(pages, fields)
    return filter_available(explode_items(replies, ["playlist_id", "page_no"]))


def explode_page_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per item of every successful logged reply, null tracks included."""
    return page_items(tables.read_pages(spark, base_dir)).select(
        "playlist_id", "page_no", "fetched_at", F.col("item_pos").cast("int"), "added_at",
        "track_id", "track_uri")


def available_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items whose track exists and has a non-empty id (local files never appear)."""
    return available_items(tables.read_pages(spark, base_dir)).select(
        "playlist_id", "page_no", F.col("item_pos").cast("int"), "track_id")


def flatten_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each available track flattened into the fourteen song fields the producer sends."""
    paths = dict(FLAT_SONG_PATHS, track_id="track.id")
    items = available_items(tables.read_pages(spark, base_dir), paths)
    return items.select("playlist_id", "page_no", F.col("item_pos").cast("int"), *flat_song_columns())


def artist_name_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every available track: its artists' names and ids as two parallel lists."""
    items = available_items(tables.read_pages(spark, base_dir),
                            {"track_id": "track.id", "names": "track.artists.name", "ids": "track.artists.id"})
    return items.select("playlist_id", "page_no", F.col("item_pos").cast("int"), "names", "ids")


def unlanded_items(pages: DataFrame, objects: DataFrame) -> DataFrame:
    """Available items whose id equals no landed key; repeats of an id all survive."""
    items = available_items(pages)
    return (items.join(landed_keys(objects), items.track_id == F.col("key"), "left_anti")
            .select("playlist_id", "page_no", F.col("item_pos").cast("int"), F.col("track_id").alias("id")))


def unlanded_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Available playlist songs whose id is not among the landed keys."""
    return unlanded_items(tables.read_pages(spark, base_dir), tables.read_landed_objects(spark, base_dir))


def top_playlisted_tracks(spark: SparkSession, base_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` tracks found in the most playlists (reach), ties by id; with item counts.

    Counting is partially aggregated per ``(id, playlist)`` and per id; the
    top-k is taken per partition before the final merge, so no task sees more
    than ``top`` candidates from each partition.
    """
    items = available_items(tables.read_pages(spark, base_dir))
    per_pair = items.groupBy("track_id", "playlist_id").agg(F.count("*").alias("n"))
    per_track = per_pair.groupBy("track_id").agg(F.count("*").alias("reach"), F.sum("n").alias("occurrences"))
    best = per_track.orderBy(F.desc("reach"), F.asc("track_id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("reach"), F.asc("track_id")))
    return best.select(rank.cast("int").alias("rank"), F.col("track_id").alias("id"),
                       F.col("reach").cast("bigint"), F.col("occurrences").cast("bigint"))


# ---------------------------------------------------------------- chain walk

def walk_playlist_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replies each playlist's walk reaches: step, page number, status and item count."""
    w = walk.walk_pages(tables.read_pages(spark, base_dir), with_sizes=True)
    return w.pages.select("playlist_id", F.col("step").cast("int"), "page_no", "status",
                          F.col("n_items").cast("int"))


def failed_page_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct failed reply and whether a later reply for the same page succeeded."""
    pages = tables.read_pages(spark, base_dir).select("playlist_id", "url", "page_no", "status", "fetched_at")
    failed = pages.where(F.col("status") != 200).dropDuplicates(["playlist_id", "url", "page_no", "status", "fetched_at"])
    last_ok = (pages.where(F.col("status") == 200).groupBy("playlist_id", "url")
               .agg(F.max("fetched_at").alias("last_ok")))
    return (failed.join(last_ok, ["playlist_id", "url"], "left")
            .select("playlist_id", "page_no", "status", "fetched_at",
                    F.coalesce(F.col("last_ok") > F.col("fetched_at"), F.lit(False)).alias("recovered")))


def walked_ids(pages: DataFrame, done: walk.Walk) -> DataFrame:
    """Ids of the available songs of each playlist's walk, with ``step``, ``page_no`` and ``item_pos``."""
    return walk.walked_items(pages, done, {"id": "track.id"}).where(is_available(F.col("id")))


def playlist_fetch_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per playlist: declared length, items reached by the walk, available ones, and how the walk ended."""
    pages = tables.read_pages(spark, base_dir)
    w = walk.walk_pages(pages)
    items = walk.walked_items(pages, w, {"track_id": "track.id"})
    counts = items.groupBy("playlist_id").agg(F.count("*").alias("fetched"),
                                               F.count_if(is_available(F.col("track_id"))).alias("available"))
    return (tables.read_playlists(spark, base_dir).select("playlist_id", F.col("track_total").alias("declared"))
            .join(w.ends.select("playlist_id", "ended"), "playlist_id", "left")
            .join(counts, "playlist_id", "left")
            .select("playlist_id", F.col("declared").cast("int"),
                    F.coalesce("fetched", F.lit(0)).cast("bigint").alias("fetched"),
                    F.coalesce("available", F.lit(0)).cast("bigint").alias("available"),
                    F.coalesce("ended", F.lit("missing")).alias("ended")))


def next_link_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Playlists whose chain of next links returns to an address already visited."""
    w = walk.walk_pages(tables.read_pages(spark, base_dir))
    return (w.ends.where(F.col("ended") == "cycle")
            .select("playlist_id", "cycle_at", F.col("replies").cast("int").alias("steps")))


def batch_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per walked playlist: available songs and the ten-song batches they fill (before dropping landed songs)."""
    pages = tables.read_pages(spark, base_dir)
    w = walk.walk_pages(pages)
    items = walk.walked_items(pages, w, {"track_id": "track.id"}).where(is_available(F.col("track_id")))
    totals = batching.batch_totals(items)
    return (w.ends.select("playlist_id").join(totals, "playlist_id", "left")
            .select("playlist_id", F.coalesce("songs", F.lit(0)).cast("bigint").alias("songs"),
                    F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches")))


# ---------------------------------------------------------------- batches

def new_songs(songs: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Songs whose id equals no known key, compared exactly; repeats survive."""
    return songs.join(known_keys, songs.id == F.col("key"), "left_anti")


def numbered_new_songs(songs: DataFrame, objects: DataFrame, by_page: bool = False) -> DataFrame:
    """New ones of the walked ``songs`` numbered 1..n per playlist in walk order, with their batch number.

    ``songs`` need no more than their ids and places (see :func:`walked_ids`).  The new
    songs are written once: numbering reads them three times.  With ``by_page`` they are written
    as one row per page, with the ``places`` of its new songs and the number of the first one.
    """
    fresh = new_songs(songs, landed_keys(objects))
    if by_page:
        # Songs of a page seldom meet in a task before they are dealt out by page.
        fresh = (fresh.select("playlist_id", "step", "item_pos").repartition("playlist_id", "step").groupBy("playlist_id", "step")
                 .agg(F.count("*").alias("n"), F.sort_array(F.collect_list("item_pos")).alias("places")))
    order = {"position": "places", "held": "n"} if by_page else {}
    return batching.number_in_order(write_once(fresh, "new-songs"), **order).withColumn("batch_no", batching.batch_number())


def page_songs(numbered: DataFrame, pages: DataFrame, done: walk.Walk) -> DataFrame:
    """``playlist_id``, the ``first`` number and the ``songs`` with all fields of every page with songs ``numbered`` by page.

    The numbers travel to the replies as one short list per page, so the songs' fields are shuffled once.
    """
    places = numbered.select("playlist_id", "step", F.col("seq").alias("first"), "places")
    holding = walk.Walk(pages=done.pages.join(places, ["playlist_id", "step"]), ends=done.ends)
    return (walk.walked_replies(pages, holding, FLAT_SONG_PATHS, keep=("first", "places"))
            .select("playlist_id", "first",
                    F.transform("places", lambda place: song_struct(F.get("items", place))).alias("songs")))


def song_batches(pages: DataFrame, objects: DataFrame, done: walk.Walk | None = None) -> DataFrame:
    """``playlist_id, batch_no, n_songs, songs`` (array of song structs in order).

    Pass ``done`` to reuse a walk of the same pages computed before.
    """
    done = done if done is not None else walk.walk_pages(pages)
    numbered = numbered_new_songs(walked_ids(pages, done), objects, by_page=True)
    parts = (page_songs(numbered, pages, done)
             .select("playlist_id", F.explode(batching.page_parts(F.col("songs"), F.col("first"))).alias("part"))
             .select("playlist_id", "part.*"))
    return (batching.join_parts(parts)
            .select("playlist_id", "batch_no", F.col("size").alias("n_songs"), "songs"))


def numbered_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The new songs of the stored page log by id, numbered."""
    pages = tables.read_pages(spark, base_dir)
    return numbered_new_songs(walked_ids(pages, walk.walk_pages(pages)), tables.read_landed_objects(spark, base_dir))


def number_song_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every new song's place (``seq``) and batch number within its playlist."""
    return numbered_ids(spark, base_dir).select("playlist_id", "page_no", F.col("item_pos").cast("int"), "id", "seq", "batch_no")


def chunk_song_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each playlist's new songs packed in order into batches of at most ten ids."""
    return (batching.chunk_batches(numbered_ids(spark, base_dir), F.col("id"))
            .select("playlist_id", "batch_no", "size", F.col("songs").alias("ids")))


def encode_batches(batches: DataFrame) -> DataFrame:
    """Add ``value``: the UTF-8 JSON array of the batch's songs, null fields written."""
    return batches.withColumn("value", to_json_bytes("songs"))


def encode_song_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every produced batch encoded as the message value the producer sends."""
    batches = song_batches(tables.read_pages(spark, base_dir), tables.read_landed_objects(spark, base_dir))
    return encode_batches(batches).select("playlist_id", "batch_no", "value")


def fanout_batch_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy fan-out: a batch of n songs sent as n identical messages."""
    batches = song_batches(tables.read_pages(spark, base_dir), tables.read_landed_objects(spark, base_dir))
    return (batching.fan_out(batches, "n_songs")
            .select("playlist_id", "batch_no", "copy", F.col("n_songs").cast("int")))


@dataclass
class ProduceResult:
    """Batches sent, with their songs encoded as ``value``, and per playlist the songs walked and batches those would fill."""

    batches: DataFrame
    report: DataFrame


def produce(spark: SparkSession, pages: DataFrame, objects: DataFrame, topic_path: str,
            fanout: bool = False, partitions: int = 3, start_offsets: DataFrame | None = None) -> ProduceResult:
    """Publish each playlist's new songs to the topic, one message per batch.

    With ``fanout`` every batch is sent once per song it holds, as the legacy
    producer did; landing yields the same rows either way.  The batches are
    computed and encoded once, then published and returned.
    """
    done = walk.walk_pages(pages)
    batches = write_once(encode_batches(song_batches(pages, objects, done)).drop("songs"), "batches")
    messages = batching.fan_out(batches, "n_songs") if fanout else batches
    topic.write_messages(messages.select("playlist_id", "batch_no", "value"), topic_path,
                         partitions=partitions, order=["playlist_id", "batch_no"], key="playlist_id",
                         start_offsets=start_offsets)
    report = (done.ends.select("playlist_id")
              .join(batching.batch_totals(walked_ids(pages, done)), "playlist_id", "left")
              .select("playlist_id", F.coalesce("songs", F.lit(0)).alias("songs"),
                      F.coalesce("batches", F.lit(0)).alias("batches")))
    return ProduceResult(batches=batches, report=report)


def produce_song_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Produce the logged pages into a fresh topic; one row per batch with its songs as JSON text."""
    result = produce(spark, tables.read_pages(spark, base_dir), tables.read_landed_objects(spark, base_dir),
                     scratch_path(spark, "topic"))
    return result.batches.select("playlist_id", "batch_no", F.col("n_songs").cast("int"), utf8_text("value").alias("songs"))


# ---------------------------------------------------------------- catalogue reports

def artist_song_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per artist id of available tracks: names seen, distinct songs and playlists, and credits.

    One artist can be credited on a large share of all items; every count is
    partially aggregated (distinct counts first per ``(artist, value)``), so
    no task gathers that artist's items.
    """
    items = available_items(tables.read_pages(spark, base_dir),
                            {"track_id": "track.id", "artist_ids": "track.artists.id",
                             "artist_names": "track.artists.name"})
    credits = (items.select("playlist_id", "track_id",
                            F.explode(F.arrays_zip(F.col("artist_ids").alias("artist_id"),
                                                   F.col("artist_names").alias("name"))).alias("a"))
               .select("playlist_id", "track_id", "a.artist_id", "a.name")
               .where(F.col("artist_id").isNotNull()))
    return (credits.groupBy("artist_id")
            .agg(F.array_sort(F.collect_set("name")).alias("names"),
                 F.count_distinct("track_id").alias("songs"),
                 F.count_distinct("playlist_id").alias("playlists"),
                 F.count("*").alias("credits"))
            .select("artist_id", "names", F.col("songs").cast("bigint"), F.col("playlists").cast("bigint"),
                    F.col("credits").cast("bigint")))


def items_added_after_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items whose ``added_at`` lies after the fetch of their page: clock skew in the feed."""
    items = page_items(tables.read_pages(spark, base_dir))
    ahead = F.floor(F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("added_at")) / 1_000_000)
    return (items.where(F.col("added_at") > F.col("fetched_at"))
            .select("playlist_id", "page_no", F.col("item_pos").cast("int"), "track_id", "added_at", "fetched_at",
                    ahead.cast("bigint").alias("ahead_seconds")))
