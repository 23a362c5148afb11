"""Upkeep jobs and cross-stage reports on small hand-built tables."""

import datetime as dt
import json

import pytest
from builders import T0, messages_df, objects_df, page, pages_df, song, song_rows_df, track

from rillet.plans import catalogue
from rillet.plans.load import load_songs, working_table
from rillet.sources import tables


@pytest.fixture()
def folder(scratch):
    def put(**frames):
        for name, frame in frames.items():
            frame.write.parquet(tables.table_path(scratch, name))
        return scratch
    return put


def row(name, uri, updated=T0, popularity=None):
    return (name, None, None, None, None, None, None, None, None, None, None, popularity, uri, updated)


def test_repair_keeps_the_last_stamped_row_of_each_song(spark):
    later = T0 + dt.timedelta(seconds=1)
    songs = song_rows_df(spark, [row("old", "u1", T0, 9), row("new", "u1", later), row("b", "u2", T0, 1), row("b", "u2", T0),
                                 row("x", None), row("x", None, later), row("x", None, T0, 3), row("x", "")])
    once = catalogue.one_row_per_song(songs)
    assert sorted((r.name, r.uri or "-", r.popularity or 0, r.updated_at) for r in once.collect()) == sorted([
        ("new", "u1", 0, later), ("b", "u2", 1, T0), ("x", "-", 0, later), ("x", "-", 3, T0), ("x", "-", 0, T0)])
    assert catalogue.one_row_per_song(once).exceptAll(once).count() == 0


def test_history_keeps_what_loads_replace(spark, folder, scratch):
    base = folder(song_table=song_rows_df(spark, [row("a", "c:track:a", T0, 1), row("x", None)]))
    table, root = working_table(spark, base)
    days = [T0 + dt.timedelta(days=n) for n in range(3)]
    for day, popularity in ((days[1], 2), (days[2], 3)):
        store = objects_df(spark, [("s/a.json", song("a", "a", popularity)), ("s/b.json", song("b", "b"))])
        catalogue.load_with_history(spark, store, table, root, f"{scratch}/history", day)
    bad = objects_df(spark, [("s/a.json", song("a", "a", 9)), ("s/a2.json", song("a", "other", 9))])
    with pytest.raises(Exception):
        catalogue.load_with_history(spark, bad, table, root, f"{scratch}/history", days[2])
    versions = catalogue.song_versions(spark, table, f"{scratch}/history").collect()
    assert sorted((r.name, r.popularity or 0, r.valid_from, str(r.valid_to)) for r in versions) == sorted([
        ("a", 1, T0, str(days[1])), ("a", 2, days[1], str(days[2])), ("a", 3, days[2], "None"),
        ("b", 1, days[1], "None"), ("x", 0, T0, "None")])


@pytest.mark.parametrize("published", [False, True])
def test_history_survives_a_stop_at_any_point(spark, folder, scratch, monkeypatch, published):
    table, root = working_table(spark, folder(song_table=song_rows_df(spark, [row("a", "c:track:a", T0, 1)])))
    store = objects_df(spark, [("s/a.json", song("a", "a", 2))])
    day = T0 + dt.timedelta(days=1)

    def stop(*args, **kwargs):
        if published:
            load_songs(*args, **kwargs)
        raise KeyboardInterrupt

    monkeypatch.setattr(catalogue, "load_songs", stop)
    with pytest.raises(KeyboardInterrupt):
        catalogue.load_with_history(spark, store, table, root, f"{scratch}/history", day)
    monkeypatch.setattr(catalogue, "load_songs", load_songs)

    def popularities():
        return sorted((r.popularity, r.valid_to is None) for r in catalogue.song_versions(spark, table, f"{scratch}/history").collect())

    assert popularities() == ([(1, False), (2, True)] if published else [(1, True)])
    catalogue.load_with_history(spark, store, table, root, f"{scratch}/history", day)
    assert popularities() == [(1, False), (2, True)]


def test_refresh_takes_the_newest_named_track(spark, folder):
    stale, fresh, nameless = track("a", "old", popularity=1), track("a", "new", popularity=2), track("a", popularity=3)
    nameless["name"] = None
    base = folder(playlist_pages=pages_df(spark, [page("p", 0, tracks=[stale]), page("q", 0, tracks=[stale, fresh], fetched=9),
                                                  page("r", 0, tracks=[nameless, track("other")], fetched=10)]),
                  song_table=song_rows_df(spark, [row("old", "music:track:a"), row("kept", "music:track:b"), row("old", None)]))
    rows = catalogue.refresh_song_table(spark, base, "2024-06-01 00:00:00").collect()
    assert sorted((r.name, r.popularity or 0, r.artists or "", r.updated_at == T0) for r in rows) == [
        ("kept", 0, "", True), ("new", 2, '["Artist One"]', False), ("old", 0, "", True)]


def test_compaction_prefers_objects_with_a_body_and_reports_the_others(spark, scratch):
    store = objects_df(spark, [("s//a.json", ""), ("t/a.json.json", song("a")), ("t/a.json", song("a", "B")), ("s/b.json", "")])
    out = catalogue.compact_store(spark, store, scratch)
    assert {(r.key, r.path, r.folded) for r in out.objects.collect()} == {("a", "t/a.json", 2), ("b", "s/b.json", 0)}
    assert {(r.path, r.kept_path) for r in out.folded.collect()} == {("s//a.json", "t/a.json"), ("t/a.json.json", "t/a.json")}
    again = catalogue.compact_store(spark, out.objects.select("path", "body", "size", "last_modified"), f"{scratch}/again")
    assert {r.folded for r in again.objects.collect()} == {0}


def test_empty_objects_get_their_song_from_the_latest_reply(spark, scratch):
    log = pages_df(spark, [page("p", 0, tracks=[track("a", "old"), track("b")]), page("p", 0, tracks=[None, track("a", "new")], fetched=5),
                           page("q", 1, tracks=[track("A", "other")], fetched=9), page("q", 0, status=500, fetched=9)])
    store = objects_df(spark, [("s//a.json", ""), ("s/a.json.json", ""), ("s/b.json", ""), ("t/b.json", song("b")), ("s/gone.json", "")])
    rows = catalogue.restore_store(spark, store, log, scratch).collect()
    assert {r.path: r.record and json.loads(r.record)["name"] for r in rows} == {
        "s//a.json": "new", "s/a.json.json": "new", "s/gone.json": None}
    written = {r.path: (r.body, r.size, r.last_modified == T0) for r in spark.read.parquet(f"{scratch}/objects").collect()}
    before = {r.path: (r.body, r.size, True) for r in store.collect()}
    assert {path: written[path] for path in ("s/b.json", "t/b.json", "s/gone.json")} == {
        path: before[path] for path in ("s/b.json", "t/b.json", "s/gone.json")}
    assert len(written) == 5 and written["s//a.json"][0] == rows[0].record and not written["s//a.json"][2]


def test_snapshot_changes_ignore_moves_and_incomplete_fetches(spark):
    a, b, c = track("a"), track("b"), track("c")
    before = pages_df(spark, [page("p", 0, tracks=[a, b]), page("p", 1, tracks=[c, None]), page("cut", 0, tracks=[a]),
                              page("cut", 1, status=500), page("gone", 0, tracks=[a])])
    after = pages_df(spark, [page("p", 0, status=500), page("p", 0, tracks=[c, a, a], fetched=5),
                             page("p", 0, tracks=[c, a], fetched=5), page("p", 0, tracks=[b] * 9, fetched=4),
                             page("cut", 0, tracks=[b])])
    rows = catalogue.snapshot_changes(before, after).collect()
    assert {tuple(r) for r in rows} == {("p", "a", "added", 1), ("p", "b", "removed", 1)}


def test_stages_of_each_song_key(spark, folder):
    base = folder(
        playlist_pages=pages_df(spark, [page("p", 0, tracks=[track("listed"), track("sent"), track("sent"), track("")]),
                                        page("p", 1, status=500)]),
        topic_messages=messages_df(spark, [(0, 0, [song("sent"), {"name": "no uri"}])]),
        landed_objects=objects_df(spark, [("s/void.json", ""), ("s/bare.json", {"uri": "c:track:bare", "name": None}),
                                          ("s/kept.json", ""), ("s//kept.json", song("kept", "")), ("s/done.json", "")]),
        song_table=song_rows_df(spark, [row("n", "c:track:done"), row("n", None)]))
    assert {r.key: r.status for r in catalogue.trace_song_stages(spark, base).collect()} == {
        "listed": "listed", "sent": "sent", "void": "unreadable", "bare": "unnamed", "kept": "landed", "done": "loaded"}


def test_decades_and_totals_per_market(spark, folder):
    lists = spark.createDataFrame([("p", "SE"), ("q", "SE"), ("r", None)], "playlist_id string, market string")
    old, new = track("a", release_date="1987", popularity=2), track("b", release_date="198x", popularity=None)
    same = page("p", 0, tracks=[old, new])
    base = folder(playlist_pages=pages_df(spark, [same, same, page("q", 0, tracks=[old]), page("r", 0, tracks=[old])]),
                  playlists=lists)
    rows = {tuple(r) for r in catalogue.market_decade_report(spark, base).collect()}
    assert rows == {("decade", "SE", 1980, 2, 1, 2, 2.0), ("decade", "SE", None, 1, 1, 1, None),
                    ("decade", None, 1980, 1, 1, 1, 2.0), ("market", "SE", None, 2, 2, 3, 2.0),
                    ("market", None, None, 1, 1, 1, 2.0), ("all", None, None, 3, 2, 4, 2.0)}
