"""Staging, merge and publishing on hand-built landing stores and song tables."""

import datetime as dt

import pytest
from builders import objects_df, song
from rillet.operators import staging as S
from rillet.plans.load import load_songs

NOW = dt.datetime(2024, 6, 1)
OLD = dt.datetime(2024, 1, 1)


def staged_of(spark, bodies):
    return S.stage(objects_df(spark, [(f"landing/songs/{i}.json", b) for i, b in enumerate(bodies)]))


def target_row(uri, name="N", album="Al", popularity=1, artists='["A"]', updated=OLD):
    return (name, artists, album, "al", 1000, "u", '["a"]', dt.date(2020, 1, 1), 1, 1, False, popularity, uri, updated)


def test_names_null_absent_and_empty(spark):
    recs = [song("a", name=None), {k: v for k, v in song("b").items() if k != "name"}, song("c", name="")]
    staged = staged_of(spark, recs).collect()
    assert [r.name for r in staged] == [""]


def test_identical_members_collect_both_lists(spark):
    staged = staged_of(spark, [song("a", artists=["A", "B"]), song("a", artists=["A", "B"])]).collect()
    assert len(staged) == 1
    assert staged[0].artists == '["A","B"], ["A","B"]'


def test_flat_style_joins_every_name(spark):
    objects = objects_df(spark, [("p1", song("a", artists=["A", "B"])), ("p2", song("a", artists=["A", "B"]))])
    row = S.stage(objects, style="flat").first()
    assert row.artists == "A, B, A, B"


def test_raw_date_text_keeps_groups_apart(spark):
    staged = staged_of(spark, [song("a", release_date="2020-03"), song("a", release_date="2020-03-01")]).collect()
    assert sorted(r.release_date for r in staged) == [dt.date(2020, 3, 1), dt.date(2020, 3, 1)]
    assert len(staged) == 2


def test_numbers_as_text_group_with_numbers(spark):
    staged = staged_of(spark, [song("a", popularity=12), song("a", popularity="12")]).collect()
    assert len(staged) == 1


def test_load_creates_a_missing_table(spark, scratch):
    name = "absent_" + scratch.rsplit("-", 1)[-1]
    objects = objects_df(spark, [("p1", song("a")), ("p2", dict(song("b"), uri=None))])
    r = load_songs(spark, objects, name, f"{scratch}/snapshots", NOW)
    assert (r.inserted, r.changed, r.rows_after) == (2, 0, 2)
    assert sorted(str(x.uri) for x in spark.table(name).collect()) == ["None", "c:track:a"]
