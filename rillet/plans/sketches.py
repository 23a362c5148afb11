"""Approximate reports over the pages and the landing store.

Each report trades exactness for a summary of bounded size: sketches are
built per partition and merged, so no task holds more than one sketch per
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import key_from_path
from rillet.operators.records import landed_keys
from rillet.plans.produce import available_items
from rillet.sources import tables

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_tracks_per_playlist(spark: SparkSession, base_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Per playlist, an HLL estimate of its distinct available track ids (about 1.6% error at k=12).

    Small playlists stay exact: the sketch keeps a plain list until it fills.
    """
    items = available_items(tables.read_pages(spark, base_dir))
    return (items.groupBy("playlist_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("track_id", F.lit(lg_config_k))).alias("distinct_tracks"))
            .select("playlist_id", F.col("distinct_tracks").cast("bigint")))


def approx_new_song_count(spark: SparkSession, base_dir: str, lg_config_k: int = 15) -> DataFrame:
    """HLL estimates of distinct available ids and of those that are not landed keys (about 0.6% error).

    New ids are marked by a join with the landed keys and counted by a sketch of
    their own: the difference of two sketches would have the error of the larger
    one, which is many times a small number of new ids.
    """
    items = available_items(tables.read_pages(spark, base_dir)).select("track_id").distinct()
    landed = landed_keys(tables.read_landed_objects(spark, base_dir)).withColumn("landed", F.lit(True))
    marked = items.join(landed, items.track_id == F.col("key"), "left")

    def estimate(ids):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(ids, F.lit(lg_config_k))), F.lit(0)).cast("bigint")

    return marked.agg(estimate(F.when(F.col("landed").isNull(), F.col("track_id"))).alias("new_ids"),
                      estimate(F.col("track_id")).alias("seen_ids"))


def approx_popularity_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate popularity quantiles over distinct available tracks (rank error about 1/accuracy)."""
    items = available_items(tables.read_pages(spark, base_dir), {"track_id": "track.id",
                                                                 "popularity": "track.popularity"})
    per_track = items.groupBy("track_id").agg(F.any_value("popularity", ignoreNulls=True).alias("popularity"))
    qs = per_track.where(F.col("popularity").isNotNull()).agg(
        F.percentile_approx("popularity", list(QUANTILES), accuracy).alias("v"))
    return qs.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint"))


def approx_top_tracks(spark: SparkSession, base_dir: str, share: float = 0.01, tracked: int = 10000) -> DataFrame:
    """Tracks making up at least ``share`` of available items, with frequent-items estimates.

    ``approx_top_k`` keeps ``tracked`` counters per partial sketch; its count
    error stays far below ``share / 5`` of the items, so reporting the ids
    estimated at ``0.75 * share`` or more keeps every true heavy hitter and
    no id below half the share.
    """
    items = available_items(tables.read_pages(spark, base_dir))
    top_n = int(1 / (share * 0.5)) + 1
    agg = items.agg(F.count("*").alias("n"),
                    F.expr(f"approx_top_k(track_id, {top_n}, {tracked})").alias("top"))
    return (agg.select("n", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.col("n") * (share * 0.75))
            .select(F.col("t.item").alias("id"), F.col("t.count").cast("bigint").alias("items")))


def approx_unlanded_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Available songs whose id's 64-bit fingerprint is not that of a landed key.

    The landed keys are summarised by one number each, so the join moves and
    compares 8 bytes instead of a text.  Landed keys are never kept; a new id is
    lost, with all its items, only if it shares a landed key's fingerprint.
    """
    items = available_items(tables.read_pages(spark, base_dir)).withColumn("print", F.xxhash64("track_id"))
    landed = (tables.read_landed_objects(spark, base_dir)
              .select(F.xxhash64(key_from_path("path")).alias("print")).distinct())
    return items.join(landed, "print", "left_anti").select(
        "playlist_id", "page_no", F.col("item_pos").cast("int"), F.col("track_id").alias("id"))
