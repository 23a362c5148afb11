"""Operators over logged playlist page replies.

A page reply holds an ``items`` array of up to a hundred entries; the
operators here keep one row per reply as long as possible and explode only
what a job needs.  Nested fields are addressed by path (``items.track.id``)
so the Parquet scan reads only those leaves.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rillet.session import write_once

OK = 200
# Columns that identify one logged reply, except for rare replies that differ in other columns only.
REPLY_KEY = ["playlist_id", "page_no", "fetched_at", "status"]
# So many keys logged more than once are looked up by filters; more are marked in a table of slots.
LISTED_KEYS = 500
# Slots that keys are hashed to: a broadcast table of them stays small, whatever the number of repeated keys.
KEY_SLOTS = 1 << 21
# Fields of a song as the producer sends it, in message order.
SONG_FIELDS = ["id", "name", "artists", "album", "album_id", "duration_ms", "external_url", "artist_ids",
               "release_date", "track_number", "disc_number", "explicit", "popularity", "uri"]
WEB_PROVIDER = "web"


def item_leaf(path: str) -> Column:
    """Array over ``items`` of one leaf; a path through ``track.artists`` gives one list per item."""
    if path.startswith("track.artists."):
        leaf = path[len("track.artists."):]
        return F.transform(F.col("items.track.artists"), lambda artists: artists[leaf])
    return F.col(f"items.{path}")


def item_arrays(fields: dict[str, str]) -> Column:
    """Zip the chosen item leaves (``name -> path under an item``) into one array of structs."""
    return F.arrays_zip(*[item_leaf(path).alias(name) for name, path in fields.items()])


def distinct_ok_replies(pages: DataFrame, fields: dict[str, str], extra: tuple = ()) -> DataFrame:
    """Status-200 replies with items, each distinct logged row once, items cut to ``fields``.

    Rows are the same only when equal in every column, ``items`` included.
    Keys logged more than once are found on the narrow columns first; only their
    rows are read and compared whole.  Up to ``LISTED_KEYS`` such keys become
    filters, whose fetch times let the scan skip row groups and pages without
    any of them; a log without repeated keys is read once, cut to ``fields``.
    More keys are told by the slot they are hashed to, so that only replies in a
    repeated key's slot are shuffled; a single reply there is compared with no other.
    The keys are counted once, however they are then told.
    """
    good = pages.where((F.col("status") == OK) & F.col("items").isNotNull())
    repeated = write_once(pages.where(F.col("status") == OK).groupBy(*REPLY_KEY).agg(F.count("*").alias("n"))
                          .where("n > 1").select(*REPLY_KEY), "repeated-replies")
    wanted = [*REPLY_KEY, *extra, item_arrays(fields).alias("items")]
    listed = repeated.limit(LISTED_KEYS + 1).collect()
    if not listed:
        return good.select(*wanted)
    if len(listed) <= LISTED_KEYS:
        times, keys = _key_filters(pages, listed)
        once, several = good.where(~keys), good.where(times & keys)
    else:
        slots = F.broadcast(repeated.select(_key_slot().alias("slot")).distinct())
        once, several = (good.join(slots, _key_slot() == F.col("slot"), how) for how in ("left_anti", "left_semi"))
    whole_row = F.sha2(F.to_json(F.struct(*pages.columns), {"ignoreNullFields": "false"}), 256)
    several = (several.select(*wanted, whole_row.alias("whole_row"))
               .dropDuplicates([*REPLY_KEY, "whole_row"]).drop("whole_row"))
    return once.select(*wanted).unionByName(several)


def _key_slot() -> Column:
    return F.pmod(F.xxhash64(*REPLY_KEY), F.lit(KEY_SLOTS))


def _key_filters(pages: DataFrame, listed: list[Row]) -> tuple[Column, Column]:
    """Filters for replies with the fetch times, and with the whole keys, of the listed ones."""
    def literal(row, name):
        return F.lit(str(row[name])).cast(pages.schema[name].dataType).alias(name)

    keys = F.struct(*REPLY_KEY).isin([F.struct(*(literal(row, name) for name in REPLY_KEY)) for row in listed])
    # The scan takes short value lists as they are, but only the range of longer ones.
    times = [F.col("fetched_at").isin([literal(row, "fetched_at") for row in listed[i:i + 10]])
             for i in range(0, len(listed), 10)]
    return functools.reduce(operator.or_, times), keys


def explode_items(replies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``items`` with its 0-based ``item_pos``; empty arrays give nothing."""
    keep = keep if keep is not None else [c for c in replies.columns if c != "items"]
    return (replies
            .select(*keep, F.posexplode("items").alias("item_pos", "item"))
            .select(*keep, "item_pos", "item.*"))


def is_available(track_id: Column) -> Column:
    """A track is available when it exists and its id is neither NULL nor ''."""
    return track_id.isNotNull() & (track_id != "")


def filter_available(items: DataFrame, id_col: str = "track_id") -> DataFrame:
    return items.where(is_available(F.col(id_col)))


# Item leaves needed to flatten a track into the producer's song fields.
FLAT_SONG_PATHS = {
    "id": "track.id",
    "name": "track.name",
    "uri": "track.uri",
    "artists": "track.artists.name",
    "artist_ids": "track.artists.id",
    "album": "track.album.name",
    "album_id": "track.album.id",
    "release_date": "track.album.release_date",
    "external_urls": "track.external_urls",
    "duration_ms": "track.duration_ms",
    "track_number": "track.track_number",
    "disc_number": "track.disc_number",
    "explicit": "track.explicit",
    "popularity": "track.popularity",
}


def flat_song_columns(provider: str = WEB_PROVIDER) -> list[Column]:
    """The fourteen song fields from exploded item leaves named as in ``FLAT_SONG_PATHS``."""
    exprs = {name: F.col(name) for name in SONG_FIELDS}
    exprs["external_url"] = F.try_element_at(F.col("external_urls"), F.lit(provider))
    return [exprs[name].alias(name) for name in SONG_FIELDS]


def song_struct(item: Column, provider: str = WEB_PROVIDER) -> Column:
    """The song fields of one item, with leaves named as in ``FLAT_SONG_PATHS``, packed in message order."""
    return F.struct(*[(F.try_element_at(item["external_urls"], F.lit(provider)) if name == "external_url" else item[name])
                      .alias(name) for name in SONG_FIELDS])
