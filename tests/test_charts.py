"""What is popular, where, and in which company, on small hand-built tables."""

import datetime as dt
import itertools
import random

import pytest
from builders import T0, page, pages_df, track
from pyspark.sql import functions as F

from rillet.operators.asof import latest_at
from rillet.plans import charts
from rillet.sources.tables import SONG_VERSION_SCHEMA

DAY = dt.timedelta(days=1)


def version(uri, since, popularity=1, artists=("a",), name="N", duration=1000):
    return (uri, since, name, None if artists is None else list(artists), duration, popularity)


@pytest.mark.parametrize("period", ["DAY", "MONTH", "YEAR"])
def test_latest_state_equals_a_plain_search(spark, period):
    random.seed(2)
    keys = ["hot"] * 5 + ["k1", "k2", None]
    states = [(random.choice(keys), random.choice([None, T0 + random.randrange(-400, 400) * DAY / 7]), random.choice([None, 1, 2, 3]))
              for _ in range(300)]
    events = [(i, random.choice([*keys, "unknown"]), random.choice([None, T0 + random.randrange(-500, 500) * DAY / 7])) for i in range(300)]
    found = latest_at(spark.createDataFrame(events, "id int, key string, at timestamp_ntz"),
                      spark.createDataFrame(states, "key string, since timestamp_ntz, value int"), "key", "at", "since", "value", period)
    plain = {}
    for event, key, at in events:
        held = [(since, value is not None, value) for k, since, value in states
                if None not in (key, at, since) and k == key and since <= at]
        plain[event] = max(held)[2] if held else None
    assert {r.id: r.value for r in found.collect()} == plain and found.columns == ["id", "key", "at", "value"]


def test_scouting_compares_songs_with_their_value_when_added(spark, scratch):
    def rated(tid, popularity):
        return track(tid, popularity=popularity)

    log = [page("p", 0, tracks=[rated("a", 9), rated("a", 9), rated("b", 1), rated("c", None), None, rated("", 1)]),
           page("q", 0, tracks=[rated("new", 5)]), page("r", 0, tracks=[])]
    pages_df(spark, [*log, log[0]]).write.parquet(f"{scratch}/playlist_pages.parquet")
    rows = [version("music:track:a", T0, 4), version("music:track:a", T0 - DAY, 7), version("music:track:a", T0, None),
            version("music:track:a", T0 + DAY, 8), version("music:track:b", T0 - DAY, 6), version("music:track:b", T0, None),
            version("music:track:c", T0, 3), version("music:track:new", T0 + DAY, 1)]
    spark.createDataFrame(rows, SONG_VERSION_SCHEMA).write.parquet(f"{scratch}/song_versions.parquet")
    report = {tuple(r) for r in charts.playlist_scouting_report(spark, scratch).collect()}
    assert report == {("p", 4, 2, 4.0, 9.0, 2), ("q", 1, 0, None, None, 0)}


def test_chart_places_last_places_and_runs(spark, scratch):
    def month(n, day=1):
        return dt.datetime(2024, n, day)

    rows = [version("s1", month(1), 5, ["a", "a", None]), version("s1", month(1), 5, ["b"]), version("s1", month(1), 4, ["c"]),
            version("s1", month(3, 31), None), version("s2", month(2), 9, ["b"]), version("s2", month(4), 2, ["b"]),
            version("s3", month(5, 2), 1, ["a"]), version("s4", month(1), 0, ["d"]), version("s5", month(2), 3, None)]
    spark.createDataFrame([*rows, rows[0]], SONG_VERSION_SCHEMA).write.parquet(f"{scratch}/song_versions.parquet")
    chart = charts.monthly_artist_chart(spark, scratch).orderBy("month", "place").collect()
    assert [(r.month.month, *r[1:]) for r in chart] == [
        (1, 1, "a", 5, 1, None, 1), (1, 2, "b", 5, 1, None, 1), (2, 1, "b", 14, 2, 2, 2), (2, 2, "a", 5, 1, 1, 2),
        (3, 1, "b", 9, 1, 1, 3), (4, 1, "b", 2, 1, 1, 4), (5, 1, "b", 2, 1, 1, 5), (5, 2, "a", 1, 1, None, 1)]
    assert charts.monthly_artist_chart(spark, scratch, places=1).count() == 5


@pytest.mark.parametrize("long_playlist", [0, 5, 12, 1000])
def test_frequent_pairs_equal_a_plain_count(spark, long_playlist):
    random.seed(4)
    lists = {f"p{i}": random.sample(range(20), random.choice([2, 4, 6, 19])) for i in range(40)} | {"all": range(20)}
    plain = {}
    for tracks in lists.values():
        for pair in itertools.combinations(sorted(tracks), 2):
            plain[pair] = plain.get(pair, 0) + 1
    held = spark.createDataFrame([(name, t) for name, tracks in lists.items() for t in tracks], "playlist_id string, track long")
    for least in (1, 3, 9):
        found = charts.frequent_pairs(held, least, long_playlist).collect()
        assert len(found) == len({(r.a, r.b) for r in found})
        assert {(r.a, r.b): r.together for r in found} == {pair: n for pair, n in plain.items() if n >= least}


def test_pairs_are_dealt_to_tasks_by_their_number(spark):
    lists = {"long": range(60), "short": [3, 1, 2], "single": [7], None: [1, 2]}
    held = spark.createDataFrame([(name, t) for name, tracks in lists.items() for t in tracks], "playlist_id string, track long")
    lengths = held.groupBy("playlist_id").agg(F.count("*").alias("length"))
    pairs = charts.formed_pairs(held, lengths, task_pairs=100)
    expected = [*itertools.combinations(range(60), 2), *itertools.combinations([1, 2, 3], 2)]
    assert sorted(tuple(r) for r in pairs.collect()) == sorted(expected)
    per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) > 10 and max(per_task) < 300
    assert charts.formed_pairs(held.limit(0), lengths.limit(0)).count() == 0
