"""Physical plans: pruned scans, no cartesian products, no row-at-a-time Python in the jobs."""

import json

import pytest
from builders import page, pages_df, track
from registry import job

from rillet.operators import pages

PLAIN_JOBS = ["available_tracks", "flatten_tracks", "unlanded_songs", "first_arrival_per_key", "staged_song_rows",
              "merge_change_counts", "landing_stats_per_message", "late_messages", "top_playlisted_tracks"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_or_python_rows(spark, sf001):
    for name in PLAIN_JOBS:
        plan = plan_of(job(name)(spark, sf001))
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan, name


def scan_schemas(df, table=""):
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    out = []
    for i in range(leaves.size()):
        node = leaves.apply(i)
        if node.nodeName().startswith("Scan parquet") and table in node.relation().location().rootPaths().mkString():
            out.append(node.requiredSchema().simpleString())
    return out


def test_scans_read_only_needed_leaves(spark, sf001):
    """Only the scan that compares repeated replies reads whole rows, and it skips what their fetch times rule out."""
    thin = "struct<playlist_id:string,page_no:int,status:int,fetched_at:timestamp_ntz,items:array<struct<"
    items = job("available_tracks")(spark, sf001)
    first, second = scan_schemas(items)
    assert first == thin + "track:struct<id:string>>>>" and "url:string" in second
    assert any("In(fetched_at, [" in line for line in plan_of(items).splitlines() if "url:string" in line)


def test_a_log_without_repeats_is_read_once(spark, scratch):
    pages_df(spark, [page("p", 0, tracks=[track("a")])]).write.parquet(f"{scratch}/playlist_pages.parquet")
    assert len(scan_schemas(job("available_tracks")(spark, scratch))) == 1


@pytest.mark.parametrize("listed", [0, 500])
def test_replies_count_once_unless_any_item_differs(spark, monkeypatch, listed):
    monkeypatch.setattr(pages, "LISTED_KEYS", listed)
    same, other = page("p", 0, tracks=[track("a")]), page("p", 0, tracks=[track("a", popularity=9)])
    log = pages_df(spark, [same, same, other, page("p", 0, tracks=[track("a")], fetched=1), page("q", 0, tracks=[track("a")]),
                           page("q", 1, status=500), page("q", 1, status=500)])
    rows = pages.distinct_ok_replies(log, {"track_id": "track.id"}).collect()
    assert sorted(r.playlist_id for r in rows) == ["p", "p", "p", "q"]


@pytest.fixture()
def many_repeats(spark, monkeypatch):
    """A log with more repeated replies than filters can list, and no table small enough to be sent around unasked."""
    monkeypatch.setattr(pages, "LISTED_KEYS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", ["flatten_tracks", "artist_name_lists", "artist_song_counts", "explode_page_items",
                                 "items_added_after_fetch", "available_tracks", "unlanded_songs", "approx_unlanded_songs",
                                 "approx_popularity_quantiles", "approx_new_song_count", "approx_distinct_tracks_per_playlist",
                                 "top_playlisted_tracks", "approx_top_tracks", "playlist_scouting_report", "market_decade_report"])
def test_many_repeated_replies_leave_the_others_in_place(spark, sf001, many_repeats, name):
    joins = [line for line in plan_of(job(name)(spark, sf001)).splitlines() if "Join" in line and "slot" in line]
    assert len(joins) >= 2 and all("BroadcastHashJoin" in line for line in joins)


# Each reads the page log for its items only: repeated replies have been counted by then.
COUNTED_ONCE = [
    "artist_name_lists",
    "explode_page_items",
    "items_added_after_fetch",
    "available_tracks",
    "unlanded_songs",
    "approx_unlanded_songs",
    "approx_popularity_quantiles",
    "approx_new_song_count",
    "approx_distinct_tracks_per_playlist",
    "top_playlisted_tracks",
    "approx_top_tracks",
    "artist_song_counts",
    "playlist_scouting_report",
    "market_decade_report",
]


@pytest.mark.parametrize("name", COUNTED_ONCE)
def test_many_repeated_replies_are_counted_once(spark, sf001, many_repeats, name):
    reads = scan_schemas(job(name)(spark, sf001), "playlist_pages")
    assert reads and all("items:array" in columns for columns in reads)


def test_songs_are_numbered_by_id_without_their_other_fields(spark, sf001):
    plan = plan_of(job("number_song_batches")(spark, sf001))
    assert "item_pos" in plan and "external_url" not in plan and "popularity" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_of(job("failed_page_report")(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), Not(EqualTo(status,200))]" in plan or "Not(EqualTo(status,200))" in plan


def window_partition_specs(df):
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return [node.get("partitionSpec") for node in nodes if node.get("class", "").endswith(".WindowExec")]


def test_windows_are_partitioned(spark, sf001):
    for name in ["number_song_batches", "late_messages", "first_arrival_per_key", "staged_song_rows",
                 "walk_playlist_pages", "merge_change_counts"]:
        specs = window_partition_specs(job(name)(spark, sf001))
        assert all(spec for spec in specs), name


def test_the_window_check_sees_a_global_window(spark, sf001):
    specs = window_partition_specs(job("top_playlisted_tracks")(spark, sf001))
    assert specs and not all(specs)


def test_lag_of_groups_with_and_without_commits(spark, scratch):
    from builders import T0, messages_df

    from rillet.plans import land
    from rillet.sources.tables import COMMIT_SCHEMA
    later = T0.replace(minute=30)
    commits = [("g", "songs-feed", 0, 2, later, None), ("g", "songs-feed", 0, 9, T0, None), ("h", "songs-feed", 0, 5, T0, None),
               ("h", "songs-feed", 1, 99, T0, None), ("old", "other", 0, 0, T0, None)]
    spark.createDataFrame(commits, COMMIT_SCHEMA).write.parquet(f"{scratch}/consumer_offsets.parquet")
    messages_df(spark, [(0, 1, []), (0, 2, []), (0, 4, []), (0, 7, []), (1, 3, []), (2, 0, [])]).write.parquet(f"{scratch}/topic_messages.parquet")
    assert {tuple(r) for r in land.topic_lag(spark, scratch).collect()} == {
        ("g", 0, 2, 8, 3), ("h", 0, 5, 8, 1), ("g", 1, None, 4, 1), ("h", 1, 99, 4, 0),
        ("g", 2, None, 1, 1), ("h", 2, None, 1, 1)}
