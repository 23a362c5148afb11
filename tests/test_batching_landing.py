"""Batching, fan-out and first-arrival landing on hand-built rows."""

from builders import messages_df, objects_df, page, pages_df, song, track
from pyspark.sql import functions as F
from rillet.operators import records as R
from rillet.plans.produce import encode_batches


def test_landing_outcomes_per_message(spark):
    msgs = messages_df(spark, [(0, 0, [song("a"), song("b")]), (0, 1, [song("b"), song("c")]), (0, 2, [])])
    recs = R.with_keys(R.unbatch(msgs))
    winners = R.first_arrivals(recs)
    out = {(r.offset): (r.written, r.duplicate) for r in R.message_outcomes(msgs, recs, winners).collect()}
    assert out == {0: (2, False), 1: (1, True), 2: (0, False)}


def test_first_write_wins_and_store_is_respected(spark):
    msgs = messages_df(spark, [(0, 0, [song("a", popularity=10)]), (0, 1, [song("a", popularity=99), song("z")]),
                               (1, 0, [song("b")])])
    store = objects_df(spark, [("landing/songs//z.json", song("z"))])
    recs = R.with_keys(R.unbatch(msgs))
    got = {r.key: r for r in R.first_arrivals(recs, R.landed_keys(store)).collect()}
    assert set(got) == {"a", "b"}
    assert '"popularity":10' in got["a"].record


def test_keyless_records_are_rejected_with_reason(spark):
    recs = [{"uri": "c:track:a"}, {"uri": "abc"}, {"uri": "c:track:"}, {"name": "no uri"}, {"uri": None}, {"uri": 12}]
    msgs = messages_df(spark, [(0, 0, recs)])
    rows = R.with_keys(R.unbatch(msgs)).orderBy("pos").collect()
    assert [(r.key, r.reason) for r in rows] == [("a", None), ("abc", None), ("", "empty"), ("", "absent"),
                                                 ("", "null"), ("12", None)]


def test_fanned_out_messages_land_the_same_keys(spark):
    songs = [song(f"k{i}") for i in range(5)]
    once = messages_df(spark, [(0, 0, songs)])
    fanned = messages_df(spark, [(i % 3, i, songs) for i in range(len(songs))])
    def keys(m):
        return sorted(r.key for r in R.first_arrivals(R.with_keys(R.unbatch(m))).collect())
    assert keys(once) == keys(fanned)


def test_encoded_batches_decode_to_the_songs(spark):
    df = spark.createDataFrame([("p", 1, [("a", None, ["x", None])])],
                               "playlist_id string, batch_no int, songs array<struct<id:string,name:string,artists:array<string>>>")
    enc = encode_batches(df)
    back = enc.select(F.from_json(F.decode("value", "UTF-8"), "array<struct<id:string,name:string,artists:array<string>>>")
                      .alias("s")).first()["s"]
    assert [tuple(s) for s in back] == [("a", None, ["x", None])]


def test_known_ids_are_dropped_and_repeats_kept(spark):
    from rillet.plans.produce import new_songs
    songs = spark.createDataFrame([("a",), ("a",), ("b",)], "id string")
    known = spark.createDataFrame([("b",)], "key string")
    assert sorted(r.id for r in new_songs(songs, known).collect()) == ["a", "a"]


def test_unavailable_items_give_no_rows(spark):
    from builders import page, pages_df, track

    from rillet.plans.produce import available_items
    rows = [page("p", 0, tracks=[]),
            page("q", 0, tracks=[None, track(None, name="local file"), track(""), track(" "), track("ok")])]
    got = sorted((r.playlist_id, r.item_pos, r.track_id) for r in available_items(pages_df(spark, rows)).collect())
    assert got == [("q", 3, " "), ("q", 4, "ok")]
