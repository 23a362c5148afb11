"""Declared schemas of the inputs and readers for tables stored as Parquet.

Schemas are declared, never inferred, so a reader sees the same columns on
every run and Catalyst can prune nested fields down to what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARTIST = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
ALBUM = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
                      T.StructField("release_date", T.StringType())])
TRACK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("artists", T.ArrayType(ARTIST)),
    T.StructField("album", ALBUM),
    T.StructField("external_urls", T.MapType(T.StringType(), T.StringType())),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("track_number", T.LongType()),
    T.StructField("disc_number", T.LongType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("is_local", T.BooleanType()),
])
ITEM = T.StructType([T.StructField("added_at", T.TimestampNTZType()), T.StructField("track", TRACK)])

PAGE_SCHEMA = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("next", T.StringType()),
    T.StructField("total", T.IntegerType()),
    T.StructField("items", T.ArrayType(ITEM)),
])

# A later night's log asks for fewer track fields.
REFETCH_SCHEMA = T.StructType([*PAGE_SCHEMA.fields[:-1], T.StructField("items", T.ArrayType(T.StructType([
    T.StructField("added_at", T.TimestampNTZType()),
    T.StructField("track", T.StructType(TRACK.fields[:3])),
])))])

PLAYLIST_SCHEMA = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("owner_id", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("is_public", T.BooleanType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("track_total", T.IntegerType()),
    T.StructField("first_url", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("value", T.BinaryType()),
])

LANDED_OBJECT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("last_modified", T.TimestampNTZType()),
])

COMMIT_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("metadata", T.StringType()),
])

# The song table: 13 data columns plus the audit stamp; uri is the logical key.
SONG_DATA_COLUMNS = ["name", "artists", "album", "album_id", "duration_ms", "external_url", "artist_ids",
                     "release_date", "track_number", "disc_number", "explicit", "popularity", "uri"]
SONG_TABLE_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("artists", T.StringType()),
    T.StructField("album", T.StringType()),
    T.StructField("album_id", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("external_url", T.StringType()),
    T.StructField("artist_ids", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("track_number", T.LongType()),
    T.StructField("disc_number", T.LongType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("uri", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

SONG_VERSION_SCHEMA = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("name", T.StringType()),
    T.StructField("artist_ids", T.ArrayType(T.StringType())),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("popularity", T.LongType()),
])

SCHEMAS = {
    "playlists": PLAYLIST_SCHEMA,
    "playlist_pages": PAGE_SCHEMA,
    "playlist_refetches": REFETCH_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "landed_objects": LANDED_OBJECT_SCHEMA,
    "song_table": SONG_TABLE_SCHEMA,
    "song_versions": SONG_VERSION_SCHEMA,
    "consumer_offsets": COMMIT_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))


def read_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "playlist_pages")


def read_playlists(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "playlists")


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_messages")


def read_landed_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_objects")


def read_song_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "song_table")


def read_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "consumer_offsets")
