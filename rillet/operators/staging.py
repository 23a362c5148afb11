"""Staging landed JSON objects into typed, de-duplicated song rows.

Each non-empty object body is one record.  Fields are extracted from a
VARIANT with strict casts: numbers come from JSON numbers or numeric strings
rounded half away from zero, and anything else fails the load.  Records equal
on the eleven scalar fields (with the release date as raw text) collapse into
one group whose members' artist lists are collected as aligned pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import (field_absent, field_flag, field_json_null, field_text, field_text_list,
                              field_whole_number, lists_as_flat_text, lists_as_json_text, normalize_release_date,
                              object_record)

TEXT_FIELDS = ["name", "album", "album_id", "external_url", "release_date", "uri"]
NUMBER_FIELDS = ["duration_ms", "track_number", "disc_number", "popularity"]
LIST_FIELDS = ["artists", "artist_ids"]
# Grouping fields of the staging step, with the release date as raw text.
GROUP_FIELDS = ["name", "album", "album_id", "duration_ms", "external_url", "release_date",
                "track_number", "disc_number", "explicit", "popularity", "uri"]
TYPED_COLUMNS = ["name", "artists", "album", "album_id", "duration_ms", "external_url", "artist_ids",
                 "release_date", "track_number", "disc_number", "explicit", "popularity", "uri"]


def object_records(objects: DataFrame) -> DataFrame:
    """``path`` and ``record`` (VARIANT) for every object with a non-empty body; other JSON than an object fails."""
    return (objects.where(F.col("body") != "")
            .select("path", object_record("body").alias("record")))


def typed_fields(records: DataFrame, keep: tuple = ("path",)) -> DataFrame:
    """Typed song columns from each record, plus ``has_name`` (name present and not null)."""
    cols = {}
    for name in TEXT_FIELDS:
        cols[name] = field_text("record", name)
    for name in NUMBER_FIELDS:
        cols[name] = field_whole_number("record", name)
    for name in LIST_FIELDS:
        cols[name] = field_text_list("record", name)
    cols["explicit"] = field_flag("record", "explicit")
    has_name = ~field_absent("record", "name") & ~field_json_null("record", "name")
    return records.select(*keep, *[cols[c].alias(c) for c in TYPED_COLUMNS], has_name.alias("has_name"))


def named_records(typed: DataFrame) -> DataFrame:
    """Keep records whose name is present and not null; an empty name stays."""
    return typed.where(F.col("has_name")).drop("has_name")


def duplicate_groups(named: DataFrame) -> DataFrame:
    """Collapse records equal on :data:`GROUP_FIELDS` (nulls group together).

    Each group keeps ``members`` and ``pairs``: its members' ``(artists,
    artist_ids)`` lists, repeats kept, sorted element by element with nulls
    first and a prefix before its extensions.  A member without an artists
    list contributes no pair.  Identical pairs of one group are counted
    first (a partially aggregated group-by), so a group of copies holding a
    large share of all records reaches the second aggregation as one row per
    distinct pair; the repeats are restored with ``array_repeat``.
    """
    counted = F.when(F.col("pair").isNotNull(), F.struct("pair", "n"))
    groups = pair_counts(named).groupBy(*GROUP_FIELDS).agg(F.sum("n").alias("members"),
                                                           F.collect_list(counted).alias("counted"))
    return groups.select(*GROUP_FIELDS, F.col("members").cast("bigint").alias("members"), repeated_pairs("counted").alias("pairs"))


def pair_counts(named: DataFrame, extra: tuple = ()) -> DataFrame:
    """How often (``n``) each group holds each ``pair`` of artist lists, by the ``extra`` columns too."""
    pair = F.when(F.col("artists").isNotNull(), F.struct("artists", "artist_ids")).alias("pair")
    return named.groupBy(*extra, *GROUP_FIELDS, pair).agg(F.count("*").alias("n"))


def repeated_pairs(counted: Column | str) -> Column:
    """The pairs of an array of ``(pair, n)``, sorted, each as often as counted."""
    return F.flatten(F.transform(F.sort_array(counted), lambda c: F.array_repeat(c["pair"], c["n"].cast("int"))))


def staged_rows(groups: DataFrame, year_only: str = "pad", style: str = "json", keep: tuple = ()) -> DataFrame:
    """The staging table: thirteen columns with artist texts and normalised dates, after those in ``keep``.

    ``style="json"`` stores each member's list as compact JSON joined by
    ``', '``; ``style="flat"`` joins every name of every member instead.
    """
    if style not in ("json", "flat"):
        raise ValueError("style must be 'json' or 'flat'")
    render = lists_as_json_text if style == "json" else lists_as_flat_text
    return groups.select(
        *keep, "name",
        render(F.transform("pairs", lambda p: p["artists"])).alias("artists"),
        "album", "album_id", "duration_ms", "external_url",
        render(F.transform("pairs", lambda p: p["artist_ids"])).alias("artist_ids"),
        normalize_release_date("release_date", year_only).alias("release_date"),
        "track_number", "disc_number", "explicit", "popularity", "uri")


def stage(objects: DataFrame, year_only: str = "pad", style: str = "json") -> DataFrame:
    """Landed objects to staging rows: parse, type, drop unnamed, group, render."""
    return staged_rows(duplicate_groups(named_records(typed_fields(object_records(objects)))), year_only, style)
