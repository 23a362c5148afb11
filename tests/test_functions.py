"""Column expressions on small hand-built rows, odd values included."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rillet import functions as RF


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_key_from_path(spark):
    df = one_col(spark, ["x/y/a.json", "x/a.json.json", "landing/songs//b.json", "plain", "a.jsonx.json"])
    got = [r[0] for r in df.select(RF.key_from_path("v")).collect()]
    assert got == ["a", "a", "b", "plain", "ax"]


def test_key_from_uri(spark):
    df = one_col(spark, ["c:track:a", "abc", "c:track:", "", None, " A b:é"])
    got = [r[0] for r in df.select(RF.key_from_uri("v")).collect()]
    assert got == ["a", "abc", "", "", "", "é"]


def test_object_location_and_first_url(spark):
    df = one_col(spark, ["k1"])
    row = df.select(RF.object_location("v"), RF.playlist_first_url("v")).first()
    assert row[0] == "landing/songs/k1.json"
    assert row[1] == "https://api.music.example/v1/playlists/k1/tracks"


def test_release_dates(spark):
    df = one_col(spark, ["2020-03-15", "2020-03", "2020", None])
    got = [r[0] for r in df.select(RF.normalize_release_date("v")).collect()]
    assert got == [dt.date(2020, 3, 15), dt.date(2020, 3, 1), dt.date(2020, 1, 1), None]
    prec = [r[0] for r in df.select(RF.release_date_precision("v", "null")).collect()]
    assert prec == ["day", "month", "year", "null"]


def test_year_only_choices(spark):
    df = one_col(spark, ["2020"])
    assert df.select(RF.normalize_release_date("v", "null")).first()[0] is None
    with pytest.raises(Exception):
        df.select(RF.normalize_release_date("v", "error")).collect()


@pytest.mark.parametrize("bad", ["2021-02-30", "2020-3-05", "March 2020"])
def test_invalid_release_date_fails(spark, bad):
    with pytest.raises(Exception):
        one_col(spark, [bad]).select(RF.normalize_release_date("v")).collect()


def test_numbers_from_numbers_and_numeric_text(spark):
    # Made-up records covering every accepted number spelling.
    bodies = ['{"n": 12}', '{"n": "12"}', '{"n": 12.5}', '{"n": -12.5}', '{"n": null}', '{}']
    df = one_col(spark, bodies).select(F.parse_json("v").alias("r"))
    got = [r[0] for r in df.select(RF.field_whole_number("r", "n")).collect()]
    assert got == [12, 12, 13, -13, None, None]


def test_number_text_fails(spark):
    df = one_col(spark, ['{"n": "x"}']).select(F.parse_json("v").alias("r"))
    with pytest.raises(Exception):
        df.select(RF.field_whole_number("r", "n")).collect()


def test_flags(spark):
    df = one_col(spark, ['{"e": true}', '{"e": "FALSE"}', '{"e": null}', '{}']).select(F.parse_json("v").alias("r"))
    assert [r[0] for r in df.select(RF.field_flag("r", "e")).collect()] == [True, False, None, None]
    bad = one_col(spark, ['{"e": "yes"}']).select(F.parse_json("v").alias("r"))
    with pytest.raises(Exception):
        bad.select(RF.field_flag("r", "e")).collect()


def test_absent_versus_null(spark):
    df = one_col(spark, ['{"u": null}', '{}', '{"u": "x"}']).select(F.parse_json("v").alias("r"))
    rows = df.select(RF.field_absent("r", "u"), RF.field_json_null("r", "u")).collect()
    assert [tuple(r) for r in rows] == [(False, True), (True, False), (False, False)]


def test_json_round_trip_keeps_nulls_quotes_and_unicode(spark):
    df = spark.createDataFrame([("a \"quoted\" name", None, "été ☃")], "name string, album string, other string")
    text = df.select(RF.to_json_text(F.struct("name", "album", "other"))).first()[0]
    assert json.loads(text) == {"name": 'a "quoted" name', "album": None, "other": "été ☃"}
    back = df.select(RF.to_json_bytes(F.array(F.struct("name", "album"))).alias("b")).select(
        F.size(RF.record_array("b"))).first()[0]
    assert back == 1


def test_truncated_json_fails(spark):
    # Deliberately truncated JSON, made up for the test.
    df = spark.createDataFrame([(bytearray(b'[{"id": "a"'),)], "b binary")
    with pytest.raises(Exception):
        df.select(F.size(RF.record_array("b"))).collect()


def test_invalid_utf8_fails(spark):
    # Deliberately invalid UTF-8 bytes, made up for the test.
    df = spark.createDataFrame([(bytearray(b'["\xff"]'),)], "b binary")
    with pytest.raises(Exception):
        df.select(F.size(RF.record_array("b"))).collect()


def test_list_texts(spark):
    df = spark.createDataFrame([([["A", "B"], ["A", "B"]],), ([],), ([["é", None]],)], "l array<array<string>>")
    rows = df.select(RF.lists_as_json_text("l"), RF.lists_as_flat_text("l")).collect()
    assert tuple(rows[0]) == ('["A","B"], ["A","B"]', "A, B, A, B")
    assert tuple(rows[1]) == ("", "")
    assert tuple(rows[2]) == ('["é",null]', "é")


def test_summary_text(spark):
    df = spark.createDataFrame([(14, 10)], "a bigint, b bigint")
    assert df.select(RF.summary_text("a", "b")).first()[0] == \
        "Procedure completed successfully. Loaded: 14 records. Updated: 10 records."


def test_shift_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 5),)], "t timestamp_ntz")
    assert df.select(RF.shift_seconds("t", -10)).first()[0] == dt.datetime(2023, 12, 31, 23, 59, 55)
