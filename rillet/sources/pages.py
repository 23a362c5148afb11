"""Fetching playlist pages from a paged API, and reading saved replies.

``fetch_pages`` follows each playlist's ``next`` links with a fetch function
the caller supplies (it holds any credentials; nothing secret enters a
column or a plan).  Playlists are spread over tasks by ``mapInPandas``;
inside one playlist the pages are fetched in order, as the API requires.  A
reply other than 200 ends that playlist's chain and is kept as a row with its
status, so the earlier pages survive; an address seen before ends the chain
too, which guards against ``next`` cycles.  The replies should be saved
(``save_pages``) before they are used twice, since a retried task fetches
again.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import playlist_first_url
from rillet.sources.tables import PAGE_SCHEMA

# (url) -> (HTTP status, parsed JSON body or None)
Fetch = Callable[[str], tuple[int, dict | None]]

PAGE_LIMIT = 100
ITEM_FIELDS = ("added_at", "track")
TRACK_FIELDS = ("id", "name", "uri", "artists", "album", "external_urls", "duration_ms", "track_number",
                "disc_number", "explicit", "popularity", "is_local")


def first_page_url(url: str, limit: int = PAGE_LIMIT) -> str:
    return f"{url}?offset=0&limit={limit}"


def _timestamp(value):
    if value in (None, ""):
        return None
    return pd.Timestamp(value).tz_localize(None) if pd.Timestamp(value).tzinfo else pd.Timestamp(value)


def _item(raw):
    if raw is None:
        return None
    track = raw.get("track")
    if track is not None:
        track = {k: track.get(k) for k in TRACK_FIELDS}
        if track["album"] is not None:
            track["album"] = {k: track["album"].get(k) for k in ("id", "name", "release_date")}
        if track["artists"] is not None:
            track["artists"] = [None if a is None else {"id": a.get("id"), "name": a.get("name")}
                                for a in track["artists"]]
    return {"added_at": _timestamp(raw.get("added_at")), "track": track}


def walk_playlist(playlist_id: str, url: str, fetch: Fetch, clock=None) -> Iterator[dict]:
    """Fetch one playlist's pages in order; yield one row per reply."""
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    seen, page_no = set(), 0
    while url and url not in seen:
        seen.add(url)
        status, body = fetch(url)
        ok = status == 200 and body is not None
        nxt = body.get("next") if ok else None
        yield {"playlist_id": playlist_id, "page_no": page_no, "url": url, "status": int(status),
               "fetched_at": clock(), "next": nxt, "total": body.get("total") if ok else None,
               "items": [_item(i) for i in body.get("items") or []] if ok else None}
        if not ok:
            break
        url, page_no = nxt, page_no + 1


def fetch_pages(playlists: DataFrame, fetch: Fetch, url_col: str | None = None) -> DataFrame:
    """One row per fetched reply for every playlist in ``playlists`` (``playlist_id`` and a first url).

    Without ``url_col`` the first address is built from the playlist id.
    """
    first = F.col(url_col) if url_col else playlist_first_url(F.col("playlist_id"))
    # A small table is a single split; a stated number of partitions also keeps them from being joined again.
    tasks = int(playlists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seeds = playlists.select("playlist_id", first.alias("first_url")).repartition(tasks, "playlist_id")

    def fetch_batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pid, url in zip(frame["playlist_id"], frame["first_url"]):
                for row in walk_playlist(pid, first_page_url(url), fetch):
                    yield pd.DataFrame([row], columns=[f.name for f in PAGE_SCHEMA.fields])

    return seeds.mapInPandas(fetch_batches, PAGE_SCHEMA)


def save_pages(pages: DataFrame, path: str) -> None:
    """Append fetched replies to a page log (Parquet), so later jobs never fetch twice."""
    pages.write.mode("append").parquet(path)


def read_saved_replies(spark: SparkSession, path: str) -> DataFrame:
    """Read API replies saved as JSON lines (one reply per line) with the declared page schema."""
    return spark.read.schema(PAGE_SCHEMA).option("mode", "FAILFAST").json(path)


def reply_json(row: dict) -> str:
    """One saved reply as a JSON line (timestamps as ISO text)."""
    return json.dumps(row, default=lambda v: v.isoformat() if hasattr(v, "isoformat") else str(v))
