"""Distinct logged replies, and input that must fail instead of being bent into shape."""

import pytest
from builders import messages_df, objects_df, page, pages_df, song, track

from rillet.functions import lists_as_flat_text
from rillet.operators import records, staging
from rillet.plans.produce import page_items


def test_replies_that_differ_only_in_items_both_count(spark):
    rows = [page("p", 0, tracks=[track("a")]), page("p", 0, tracks=[track("b"), track("c")]),
            page("q", 0, tracks=[track("d")]), page("q", 0, tracks=[track("d")])]
    for parts in (1, 3, 7):
        got = page_items(pages_df(spark, rows).repartition(parts)).collect()
        assert sorted((r.playlist_id, r.item_pos, r.track_id) for r in got) == [
            ("p", 0, "a"), ("p", 0, "b"), ("p", 1, "c"), ("q", 0, "d")]


@pytest.mark.parametrize("value", ["null", "{}", "7", '[1, "x"]', "[null]"])
def test_a_message_that_is_no_array_of_objects_fails(spark, value):
    with pytest.raises(Exception, match="(?i)array"):
        records.unbatch(messages_df(spark, [(0, 0, value)])).collect()


def test_an_empty_message_gives_no_record(spark):
    assert records.unbatch(messages_df(spark, [(0, 0, "[]")])).collect() == []


def test_a_boolean_is_no_number(spark):
    objects = objects_df(spark, [("landing/songs/a.json", song("a", popularity=True))])
    with pytest.raises(Exception, match="invalid number"):
        staging.typed_fields(staging.object_records(objects)).collect()


def test_a_body_that_is_no_object_fails(spark):
    with pytest.raises(Exception, match="not a JSON object"):
        staging.object_records(objects_df(spark, [("landing/songs/a.json", "[1, 2]")])).selectExpr(
            "to_json(record)").collect()


def test_flat_text_skips_missing_lists(spark):
    df = spark.createDataFrame([([["a", None], None, ["b"]],), ([None],)], "lists array<array<string>>")
    assert [r[0] for r in df.select(lists_as_flat_text("lists")).collect()] == ["a, b", ""]


def test_listed_object_keys_equal_the_written_ones(spark, tmp_path):
    from rillet.sources import landing, objects
    keys = ["é x", "_a", "a+b", "plain"]
    objects.write_objects(spark.createDataFrame([(k, "{}") for k in keys], "key string, record string"), str(tmp_path))
    assert sorted(r.key for r in landing.list_object_keys(spark, str(tmp_path)).collect()) == sorted(keys)
