"""Key and address expressions.

Three identities name a song: the track ``id``, the last ``:`` segment of its
``uri`` (the landing key) and the whole ``uri`` (the merge key).  A landed
object's name carries the landing key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the landing store and of the playlist API addresses.
LANDING_PREFIX = "landing/songs/"
OBJECT_SUFFIX = ".json"
PLAYLIST_API_ROOT = "https://api.music.example/v1/playlists/"
PLAYLIST_TRACKS_SUFFIX = "/tracks"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_from_path(path) -> Column:
    """Text after the last ``/`` of an object name with every ``.json`` removed.

    ``x/y/a.json`` and ``x/a.json.json`` both give ``a``; nothing is trimmed or decoded.
    """
    return F.replace(F.substring_index(_col(path), "/", -1), F.lit(OBJECT_SUFFIX), F.lit(""))


def key_from_uri(uri) -> Column:
    """Last ``:`` segment of a uri; a uri without ``:`` is its own key; NULL gives ``''``."""
    return F.substring_index(F.coalesce(_col(uri), F.lit("")), ":", -1)


def object_location(key, prefix: str = LANDING_PREFIX, suffix: str = OBJECT_SUFFIX) -> Column:
    """Object name for a landing key, inserted literally: ``prefix + key + suffix``."""
    return F.concat(F.lit(prefix), _col(key), F.lit(suffix))


def playlist_first_url(playlist_id, root: str = PLAYLIST_API_ROOT,
                       suffix: str = PLAYLIST_TRACKS_SUFFIX) -> Column:
    """Address of a playlist's first page of tracks."""
    return F.concat(F.lit(root), _col(playlist_id), F.lit(suffix))
