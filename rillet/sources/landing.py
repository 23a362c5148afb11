"""The landing store: one JSON object per song key.

Two layouts are supported.  The table layout keeps one row per object
(``path, body, size, last_modified``) in Parquet, appended to by each landing
run; it scales to any number of keys.  The object layout writes one
``<key>.json`` file per key under a root folder, as an object store would
hold them; it is listed by name only, read as semi-structured records, and
written by :mod:`rillet.sources.objects`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import key_from_path, now_literal, object_location
from rillet.sources.tables import LANDED_OBJECT_SCHEMA


def empty_store(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LANDED_OBJECT_SCHEMA)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_store_table(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a table-layout store; a store that does not exist yet is empty."""
    if not _path_exists(spark, path):
        return empty_store(spark)
    return spark.read.schema(LANDED_OBJECT_SCHEMA).parquet(path)


def list_object_keys(spark: SparkSession, root: str) -> DataFrame:
    """``path, key`` for every object under ``root`` in the object layout, by name only.

    A missing root means no objects.  File contents are never read.  Names are
    percent-encoded when written, so keys are decoded here.
    """
    if not _path_exists(spark, root):
        return spark.createDataFrame([], "path string, key string")
    names = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).select("path"))
    return names.select("path", F.url_decode(key_from_path(F.col("path"))).alias("key"))


def scan_object_records(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON object under ``root`` as ``path`` and one VARIANT column ``record``.

    No schema is inferred; unknown fields survive.
    """
    return (spark.read.option("singleVariantColumn", "record").option("recursiveFileLookup", "true")
            .json(root).select(F.input_file_name().alias("path"), "record"))


def store_rows(records: DataFrame, landed_at: dt.datetime | None = None) -> DataFrame:
    """Table-layout rows for landed ``(key, record)`` pairs."""
    when = landed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return records.select(
        object_location(F.col("key")).alias("path"),
        F.col("record").alias("body"),
        F.octet_length(F.col("record")).cast("bigint").alias("size"),
        now_literal(when).alias("last_modified"))


def append_store_rows(records: DataFrame, path: str, landed_at: dt.datetime | None = None) -> None:
    """Append landed records to a table-layout store."""
    store_rows(records, landed_at).write.mode("append").parquet(path)
