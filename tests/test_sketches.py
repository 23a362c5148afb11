"""Approximate reports checked against exact answers over the same tables."""

from pyspark.sql import functions as F

from rillet.functions import key_from_path
from rillet.plans import sketches
from rillet.plans.produce import available_items
from rillet.sources import tables


def exact_items(spark, base):
    return available_items(tables.read_pages(spark, base), {"track_id": "track.id", "popularity": "track.popularity"})


def test_distinct_per_playlist_within_bounds(spark, sf001):
    exact = {r.playlist_id: r.n for r in exact_items(spark, sf001).groupBy("playlist_id")
             .agg(F.count_distinct("track_id").alias("n")).collect()}
    est = {r.playlist_id: r.distinct_tracks for r in
           sketches.approx_distinct_tracks_per_playlist(spark, sf001).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[p] - n) <= max(0.05 * n, 2) for p, n in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(abs(est[p] - n) <= 0.15 * n for p, n in exact.items())


def test_new_song_count_within_three_percent(spark, sf001):
    ids = exact_items(spark, sf001).select(F.col("track_id").alias("key")).distinct()
    landed = tables.read_landed_objects(spark, sf001).select(key_from_path("path").alias("key")).distinct()
    seen, new = ids.count(), ids.join(landed, "key", "left_anti").count()
    row = sketches.approx_new_song_count(spark, sf001).first()
    assert abs(row.seen_ids - seen) <= 0.03 * seen
    assert abs(row.new_ids - new) <= 0.03 * new


def test_quantile_ranks_within_one_percent(spark, sf001):
    pops = sorted(r.p for r in exact_items(spark, sf001).groupBy("track_id")
                  .agg(F.any_value("popularity", True).alias("p")).where("p IS NOT NULL").collect())
    n = len(pops)
    for row in sketches.approx_popularity_quantiles(spark, sf001).collect():
        lo = sum(p < row.value for p in pops)
        hi = sum(p <= row.value for p in pops)
        target = row.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters(spark, sf001):
    items = exact_items(spark, sf001)
    n = items.count()
    freq = {r.track_id: r.c for r in items.groupBy("track_id").agg(F.count("*").alias("c")).collect()}
    got = {r.id: r["items"] for r in sketches.approx_top_tracks(spark, sf001).collect()}
    assert {k for k, f in freq.items() if f >= 0.01 * n} <= set(got)
    assert all(freq[k] >= 0.005 * n for k in got)
    assert all(abs(got[k] - freq[k]) <= 0.002 * n for k in got)


def test_fingerprint_filtered_songs(spark, sf001):
    from rillet.plans.produce import unlanded_songs
    exact = {(r.playlist_id, r.page_no, r.item_pos): r.id for r in unlanded_songs(spark, sf001).collect()}
    approx = {(r.playlist_id, r.page_no, r.item_pos): r.id for r in sketches.approx_unlanded_songs(spark, sf001).collect()}
    assert set(approx) <= set(exact)
    assert len(exact) - len(approx) <= 0.01 * len(exact)
    dropped_ids = {exact[k] for k in set(exact) - set(approx)}
    assert not dropped_ids & set(approx.values())


def test_few_new_ids_among_many_are_counted_within_three_percent(spark, scratch):
    """Made-up ids: 200,000 seen, 2 percent of them new."""
    ids = spark.range(200_000).select(F.concat(F.lit("t"), "id").alias("tid"), "id")
    track = F.struct(F.col("tid").alias("id"))
    pages = (ids.groupBy((F.col("id") / 100).cast("int").alias("page_no"))
             .agg(F.collect_list(F.struct(track.alias("track"))).alias("items"))
             .select(F.lit("p").alias("playlist_id"), "page_no", F.lit(200).alias("status"),
                     F.lit("2024-06-01").cast("timestamp_ntz").alias("fetched_at"), "items"))
    pages.write.parquet(f"{scratch}/playlist_pages.parquet")
    landed = ids.where("id % 50 <> 0").select(F.concat(F.lit("landing/songs/"), "tid", F.lit(".json")).alias("path"))
    landed.write.parquet(f"{scratch}/landed_objects.parquet")
    row = sketches.approx_new_song_count(spark, scratch).first()
    assert abs(row.new_ids - 4_000) <= 120
    assert abs(row.seen_ids - 200_000) <= 6_000
