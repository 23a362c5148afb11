"""Streaming jobs across restarts and failures, on small made-up topics."""

import pytest
from builders import messages_df, pages_df, page, song, track

from rillet.sources import landing
from rillet.streaming import pages as P


def write_topic_file(spark, folder, batches):
    messages_df(spark, batches).coalesce(1).write.mode("append").parquet(folder)


def test_page_ingest_waits_for_missing_pages(spark, scratch):
    folder = f"{scratch}/pages"
    first = [page("p", 0, next_page=1, tracks=[track(f"t{i}") for i in range(12)]), page("q", 0, tracks=[track("u")])]
    pages_df(spark, first).coalesce(1).write.parquet(folder)
    store = landing.empty_store(spark)
    P.page_ingest_stream(spark, folder, store, f"{scratch}/run", max_files_per_trigger=1)
    out = {(r.playlist_id, r.batch_no): (r.n_songs, r.first_id) for r in P.emitted_batches(spark, f"{scratch}/run").collect()}
    assert out == {("q", 1): (1, "u")}
    pages_df(spark, [page("p", 1, tracks=[track("t12")])]).coalesce(1).write.mode("append").parquet(folder)
    P.page_ingest_stream(spark, folder, store, f"{scratch}/run", max_files_per_trigger=1)
    out = {(r.playlist_id, r.batch_no): (r.n_songs, r.first_id) for r in P.emitted_batches(spark, f"{scratch}/run").collect()}
    assert out == {("q", 1): (1, "u"), ("p", 1): (10, "t0"), ("p", 2): (3, "t10")}


def test_page_ingest_deals_a_long_playlist_to_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(P, "FILE_PAGES", 2)
    folder = f"{scratch}/pages"
    pages_df(spark, [page("p", i, next_page=i + 1 if i < 19 else None, tracks=[track(f"t{i}")]) for i in range(20)]).write.parquet(folder)
    P.page_ingest_stream(spark, folder, landing.empty_store(spark), f"{scratch}/run")
    assert len(spark.read.parquet(f"{scratch}/run/pages").inputFiles()) > 1
    assert [(r.n_songs, r.first_id) for r in P.emitted_batches(spark, f"{scratch}/run").orderBy("batch_no").collect()] == [(10, "t0"), (10, "t10")]


def test_page_ingest_replaces_a_short_result_when_a_failed_page_succeeds_later(spark, scratch):
    folder, store = f"{scratch}/pages", landing.empty_store(spark)

    def arrive(*pages):
        pages_df(spark, list(pages)).coalesce(1).write.mode("append").parquet(folder)
        P.page_ingest_stream(spark, folder, store, f"{scratch}/run", max_files_per_trigger=1)
        return {(r.playlist_id, r.batch_no, r.n_songs, r.first_id) for r in P.emitted_batches(spark, f"{scratch}/run").collect()}

    first = page("p", 0, next_page=1, tracks=[track("a")])
    assert arrive(first, page("p", 1, status=500)) == {("p", 1, 1, "a")}
    assert arrive(page("p", 1, next_page=2, tracks=[track("b")], fetched=60)) == set()
    assert arrive(page("p", 2, tracks=[track("c")], fetched=61), page("q", 0, tracks=[track("d")])) == {
        ("p", 1, 3, "a"), ("q", 1, 1, "d")}


def test_topic_activity_counts_late_messages_once_across_a_restart(spark, scratch):
    from rillet.streaming import activity
    for part, batches in enumerate(([(0, 0, [song("a"), song("b")]), (0, 700, [song("a"), {"name": "no uri"}])],
                                    [(0, 5, [song("a")]), (0, 6, [])])):
        messages_df(spark, batches).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        for _ in range(part + 1):
            activity.follow_topic(spark, f"{scratch}/topic", f"{scratch}/run", max_files_per_trigger=1)
    rows = activity.current_activity(spark, f"{scratch}/run").orderBy("window_start").collect()
    assert [tuple(r)[1:] for r in rows] == [(3, 3, 2), (1, 2, 1)]


def test_paced_stream_emits_one_batch_per_trigger_in_order_across_a_stop(spark, scratch):
    from rillet.streaming import paced
    batches = spark.createDataFrame([("b", 2, 3), ("a", 1, 10), ("b", 1, 10), ("c", 1, 1), ("a", 2, 4)],
                                    "playlist_id string, batch_no int, n_songs int")
    paced.paced_stream(spark, batches, f"{scratch}/paced", "0 seconds", stop_after=2)
    first = paced.emitted(spark, f"{scratch}/paced").count()
    assert 1 <= first <= 5
    paced.paced_stream(spark, batches, f"{scratch}/paced", "0 seconds")
    out = paced.emitted(spark, f"{scratch}/paced").orderBy("emit_seq").collect()
    assert [(r.emit_seq, r.playlist_id, r.batch_no) for r in out] == [
        (1, "a", 1), (2, "a", 2), (3, "b", 1), (4, "b", 2), (5, "c", 1)]
    per_trigger = spark.read.parquet(f"{scratch}/paced/emitted").groupBy("batch_id").count().collect()
    assert all(r["count"] <= 1 for r in per_trigger)
