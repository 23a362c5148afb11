"""Small input tables built by the tests.  All ids, names and addresses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from rillet.sources.tables import LANDED_OBJECT_SCHEMA, MESSAGE_SCHEMA, PAGE_SCHEMA, SONG_TABLE_SCHEMA

T0 = dt.datetime(2024, 5, 31, 23, 0, 0)


def track(tid, name=None, artists=(("ar1", "Artist One"),), popularity=5, release_date="2020-01-02"):
    if tid is None and name is None:
        return None
    return {
        "id": tid, "name": name or f"Song {tid}", "uri": f"music:track:{tid}",
        "artists": [{"id": a, "name": n} for a, n in artists] if artists is not None else None,
        "album": {"id": "al1", "name": "Album", "release_date": release_date},
        "external_urls": {"web": f"https://open.example.invalid/track/{tid}"},
        "duration_ms": 1000, "track_number": 1, "disc_number": 1, "explicit": False,
        "popularity": popularity, "is_local": False,
    }


def page(playlist, page_no, status=200, next_page=None, tracks=(), fetched=0, url_page=None):
    url = f"pl/{playlist}/{page_no if url_page is None else url_page}"
    items = None if status != 200 else [{"added_at": T0, "track": t} for t in tracks]
    nxt = None if next_page is None else f"pl/{playlist}/{next_page}"
    return (playlist, page_no, url, status, T0 + dt.timedelta(seconds=fetched), nxt,
            len(tracks) if status == 200 else None, items)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def messages_df(spark, batches):
    """``batches``: list of (partition, offset, list-of-record-dicts or raw text)."""
    rows = []
    for part, off, recs in batches:
        text = recs if isinstance(recs, str) else json.dumps(recs)
        rows.append((part, off, T0 + dt.timedelta(seconds=off), bytearray(text.encode("utf-8"))))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def song(key, name="N", popularity=1, **extra):
    rec = {"id": key, "name": name, "artists": ["A"], "album": "Al", "album_id": "al", "duration_ms": 1000,
           "external_url": "u", "artist_ids": ["a"], "release_date": "2020-01-01", "track_number": 1,
           "disc_number": 1, "explicit": False, "popularity": popularity, "uri": f"c:track:{key}"}
    rec.update(extra)
    return rec


def objects_df(spark, bodies):
    """``bodies``: list of (path, dict or raw text)."""
    rows = []
    for path, body in bodies:
        text = body if isinstance(body, str) else json.dumps(body)
        rows.append((path, text, len(text.encode("utf-8")), T0))
    return spark.createDataFrame(rows, LANDED_OBJECT_SCHEMA)


def song_rows_df(spark, rows):
    return spark.createDataFrame(rows, SONG_TABLE_SCHEMA)
