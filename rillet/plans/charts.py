"""Reports on what is popular, where, and in which company."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.asof import latest_at
from rillet.operators.pages import OK, is_available
from rillet.plans.produce import available_items
from rillet.session import write_once
from rillet.sources import tables

# Playlists with more frequent tracks than this never have all their pairs formed, as far as that can be avoided.
LONG_PLAYLIST = 2000
# Pairs of tracks that one task forms, and that one task counts, about.
TASK_PAIRS = 1_000_000


def playlist_scouting_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per playlist, how popular its songs were when they were added, and how popular they are now.

    Songs without a known popularity at either time are counted as items but not compared.
    """
    items = available_items(tables.read_pages(spark, base_dir),
                            {"track_id": "track.id", "uri": "track.uri", "added_at": "added_at", "now": "track.popularity"})
    versions = tables.read_table(spark, base_dir, "song_versions").select("uri", "valid_from", F.col("popularity").alias("then"))
    rated = latest_at(items, versions, "uri", "added_at", "valid_from", "then")
    both = F.col("then").isNotNull() & F.col("now").isNotNull()
    return rated.groupBy("playlist_id").agg(
        F.count("*").alias("items"), F.count_if(both).alias("compared"),
        F.avg(F.when(both, F.col("then"))).alias("popularity_then"), F.avg(F.when(both, F.col("now"))).alias("popularity_now"),
        F.count_if(both & (F.col("now") > F.col("then"))).alias("risen"))


# ---------------------------------------------------------------- monthly chart

def standing_songs(versions: DataFrame) -> DataFrame:
    """``artist_id, popularity, month, until``: what each song gives its artists from ``month`` up to ``until``.

    A song stands in a month as its latest version by the month's end, and so on until it changes again.
    """
    tied = versions.groupBy("uri", "valid_from", "popularity").agg(
        F.array_distinct(F.flatten(F.collect_set("artist_ids"))).alias("artists"))
    monthly = (tied.groupBy("uri", F.trunc("valid_from", "MM").alias("month"))
               .agg(F.max(F.struct("valid_from", "popularity", "artists")).alias("song")))
    changed = F.lead("month").over(Window.partitionBy("uri").orderBy("month"))
    return (monthly.withColumn("until", changed).where("song.popularity IS NOT NULL")
            .select(F.explode("song.artists").alias("artist_id"), "song.popularity", "month", "until")
            .where("artist_id IS NOT NULL"))


def artist_scores(versions: DataFrame) -> DataFrame:
    """``month, artist_id, score, songs`` for every month in which an artist's songs are worth anything.

    Songs only enter and leave their artists' sums, so no song is repeated for the months it stands.
    """
    standing = standing_songs(versions)
    changes = standing.select("artist_id", "month", F.col("popularity").alias("score"), F.lit(1).alias("songs")).unionByName(
        standing.where("until IS NOT NULL").select("artist_id", F.col("until").alias("month"),
                                                   (-F.col("popularity")).alias("score"), F.lit(-1).alias("songs")))
    sums = changes.groupBy("artist_id", "month").agg(F.sum("score").alias("score"), F.sum("songs").alias("songs"))
    order = Window.partitionBy("artist_id").orderBy("month")
    last = versions.agg(F.trunc(F.max("valid_from"), "MM")).scalar()
    running = sums.select("artist_id", "month", F.sum("score").over(order).alias("score"), F.sum("songs").over(order).alias("songs"),
                          F.coalesce(F.add_months(F.lead("month").over(order), -1), last).alias("until"))
    months = F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))
    return running.where("score > 0").select(F.explode(months).alias("month"), "artist_id", "score", "songs")


def monthly_artist_chart(spark: SparkSession, base_dir: str, places: int = 50) -> DataFrame:
    """The artists with the most popular songs of every month, with their place the month before and their run so far."""
    scores = artist_scores(tables.read_table(spark, base_dir, "song_versions"))
    # The limit on the rank lets every task keep only its own best artists of a month before they are shuffled.
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("score"), "artist_id"))
    chart = scores.withColumn("place", rank).where(F.col("place") <= places)
    runs = Window.partitionBy("artist_id").orderBy("month")
    follows = F.lag("month").over(runs) == F.add_months("month", -1)
    chart = chart.withColumn("follows", F.coalesce(follows, F.lit(False))).withColumn(
        "last_place", F.when(F.col("follows"), F.lag("place").over(runs)))
    began = F.last(F.when(~F.col("follows"), F.col("month")), ignorenulls=True).over(runs)
    return chart.withColumn("began", began).select(
        "month", "place", "artist_id", "score", "songs", "last_place",
        (F.months_between("month", "began") + 1).cast("int").alias("months_running"))


# ---------------------------------------------------------------- songs in company

def formed_pairs(held: DataFrame, lengths: DataFrame, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """``a, b`` for every two tracks of each playlist, dealt out by pair, from ``held`` and the playlists' ``lengths``.

    Short lists of tracks give many pairs, so tasks are cut by the pairs they will hold instead of by the size of what
    they read.  The pairs of a long playlist are formed in several slices, each with a share of the tracks as ``a``.
    """
    pairs = F.col("length") * F.col("length") / 2
    tasks = math.ceil((lengths.agg(F.sum(pairs)).first()[0] or 0) / task_pairs) or 1
    slices = lengths.where(pairs > task_pairs).select("playlist_id", F.ceil(pairs / task_pairs).alias("slices"))
    sliced = held.join(slices, "playlist_id", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    firsts = sliced.select("playlist_id", F.pmod(F.xxhash64("track"), "slices").alias("slice"), F.col("track").alias("a"))
    seconds = sliced.select("playlist_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"),
                            F.col("track").alias("b"))
    key = ["playlist_id", "slice"]
    return (firsts.repartition(tasks, *key).join(seconds.repartition(tasks, *key), key)
            .where("a < b").select("a", "b").repartition(tasks, "a", "b"))


def frequent_pairs(held: DataFrame, least: int, long_playlist: int = LONG_PLAYLIST) -> DataFrame:
    """``a, b, together`` for tracks that at least ``least`` playlists hold both, from distinct ``(playlist_id, track)``.

    All pairs of a very long playlist would outnumber everything else.  So up to ``least - 1`` of the longest
    playlists are set aside: a frequent pair must also meet in another one.  Only for pairs that do, the
    playlists set aside are counted, from a list of at most that many for each track.
    """
    lengths = write_once(held.groupBy("playlist_id").agg(F.count("*").alias("length")), "playlist-lengths")
    longest = lengths.where(F.col("length") > long_playlist).orderBy(F.desc("length"), "playlist_id")
    aside = [row["playlist_id"] for row in longest.limit(max(0, least - 1)).collect()]
    is_aside = F.col("playlist_id").isin(aside)
    pairs = (formed_pairs(held.where(~is_aside), lengths.where(~is_aside)).groupBy("a", "b").agg(F.count("*").alias("together"))
             .where(F.col("together") >= least - len(aside)))
    if not aside:
        return pairs
    lists = held.where(is_aside).groupBy("track").agg(F.collect_set("playlist_id").alias("lists"))
    for side in ("a", "b"):
        pairs = pairs.join(lists.select(F.col("track").alias(side), F.col("lists").alias(f"{side}_lists")), side, "left")
    shared = F.coalesce(F.size(F.array_intersect("a_lists", "b_lists")), F.lit(0))
    return (pairs.select("a", "b", (F.col("together") + F.when(shared > 0, shared).otherwise(0)).alias("together"))
            .where(F.col("together") >= least))


def songs_playlisted_together(spark: SparkSession, base_dir: str, min_playlists: int = 10) -> DataFrame:
    """Pairs of tracks that at least ``min_playlists`` playlists hold together, and how much chance would explain."""
    pages = tables.read_pages(spark, base_dir).where(F.col("status") == OK)
    held = write_once(pages.select("playlist_id", F.explode("items.track.id").alias("track_id"))
                      .where(is_available(F.col("track_id"))).distinct(), "held-tracks")
    playlists = held.select(F.count_distinct("playlist_id")).scalar()
    # Numbers stand for the ids, which are several times as long, while pairs are counted.
    tracks = write_once(held.groupBy("track_id").agg(F.count("*").alias("playlists")).where(F.col("playlists") >= min_playlists)
                        .withColumn("track", F.monotonically_increasing_id()), "frequent-tracks")
    pairs = frequent_pairs(held.join(tracks, "track_id").select("playlist_id", "track"), min_playlists)
    for side in ("a", "b"):
        pairs = pairs.join(tracks.select(F.col("track").alias(side), F.struct("track_id", "playlists").alias(f"{side}_track")), side)
    first, second = F.least("a_track", "b_track"), F.greatest("a_track", "b_track")
    return pairs.select(first["track_id"].alias("track_a"), second["track_id"].alias("track_b"), "together",
                        first["playlists"].alias("playlists_a"), second["playlists"].alias("playlists_b"),
                        (F.col("together") * playlists / (first["playlists"] * second["playlists"])).alias("lift"))
