"""Ingesting logged page replies as a stream.

Replies arrive in any order.  Each micro-batch stores its rows (partitioned
by a hash bucket of the playlist), then walks again the playlists it touched,
reading back only their buckets.  A playlist whose walk ends with a NULL
``next`` or a failed reply is emitted: its new songs, numbered and packed ten
to a batch as the produce job does.  A walk waiting for a missing address
emits nothing until a later micro-batch brings the reply.

A page that failed may be fetched again later, so every walk of a playlist
is a new version of it, and only its latest version counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators import walk as W
from rillet.plans.produce import song_batches
from rillet.session import scratch_path
from rillet.sources import tables
from rillet.sources.tables import PAGE_SCHEMA
from rillet.sources.topic import stream_path
from rillet.streaming.common import read_batches, run_until_drained, write_batch
from rillet.streaming.keyindex import bucket_of

# Replies that one task writes, about.
FILE_PAGES = 2000
WALKED_SCHEMA = "playlist_id string, ended boolean, batch_id bigint"
PAGE_COLUMNS = [f.name for f in PAGE_SCHEMA.fields]
STORED_PAGE_SCHEMA = T.StructType(PAGE_SCHEMA.fields + [T.StructField("bucket", T.IntegerType()),
                                                        T.StructField("batch_id", T.LongType())])


class PageIngestBatch:
    """``foreachBatch`` handler keeping all replies and emitting playlists whose chain ended.

    Received replies are stored under ``bucket=<hash of playlist_id>/batch_id=<n>``;
    a micro-batch reads back only the buckets of the playlists it touched.
    The bucket count must stay the same for the life of a checkpoint.
    """

    def __init__(self, objects: DataFrame, work_root: str, buckets: int = 64):
        self.objects = objects
        self.buckets = buckets
        self.pages_root = f"{work_root}/pages"
        self.walked_root = f"{work_root}/walked"
        self.out_root = f"{work_root}/batches"

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        spark = pages.sparkSession
        pages = pages.withColumn("bucket", bucket_of("playlist_id", self.buckets))
        received = pages.groupBy("playlist_id", "bucket").count().persist()
        wanted = {row["bucket"]: row["pages"] for row in received.groupBy("bucket").agg(F.sum("count").alias("pages")).collect()}
        _write_bucketed(pages, self.pages_root, batch_id, wanted)
        stored = (spark.read.schema(STORED_PAGE_SCHEMA).parquet(self.pages_root)
                  .where(F.col("bucket").isin(list(wanted)) & (F.col("batch_id") <= batch_id)).select(*PAGE_COLUMNS))
        touched = received.select("playlist_id")
        # The walk reads narrow columns; the items are only joined for the pages it reaches, never by playlist.
        walk = W.walk_pages(stored.join(touched, "playlist_id", "left_semi"))
        done = walk.ends.where(F.col("ended").isin("complete", "failed")).select("playlist_id").checkpoint(eager=True)
        finished = W.Walk(pages=walk.pages.join(done, "playlist_id", "left_semi"),
                          ends=walk.ends.join(done, "playlist_id", "left_semi"))
        batches = song_batches(stored, self.objects, finished)
        out = batches.select("playlist_id", "batch_no", F.col("n_songs").cast("int"),
                             F.col("songs")[0]["id"].alias("first_id"))
        write_batch(out, self.out_root, batch_id)
        write_batch(touched.join(done.withColumn("ended", F.lit(True)), "playlist_id", "left")
                    .select("playlist_id", F.coalesce("ended", F.lit(False)).alias("ended")),
                    self.walked_root, batch_id)
        received.unpersist()


def _write_bucketed(pages: DataFrame, root: str, batch_id: int, counts: dict[int, int]) -> None:
    """Replace this micro-batch's replies under ``bucket=b/batch_id=n`` (an earlier attempt included).

    ``counts`` holds the replies per bucket: one with many, as a very long playlist gives, is dealt to several tasks.
    """
    files = {bucket: -(-count // FILE_PAGES) for bucket, count in counts.items()}
    if not files:
        return
    of_bucket = F.create_map(*[F.lit(value) for pair in files.items() for value in pair])[F.col("bucket")]
    file = F.pmod(F.xxhash64("url", "fetched_at"), of_bucket)
    (pages.withColumn("batch_id", F.lit(batch_id).cast("bigint")).repartition(sum(files.values()), "bucket", file)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "batch_id").parquet(root))


def page_ingest_stream(spark: SparkSession, pages_path: str, objects: DataFrame, work_root: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Stream page replies from ``pages_path`` until drained, emitting finished playlists."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    run_until_drained(reader.parquet(stream_path(pages_path)), PageIngestBatch(objects, work_root),
                      f"{work_root}/checkpoint")


def emitted_batches(spark: SparkSession, work_root: str) -> DataFrame:
    """The batches of every playlist's latest version, if its chain ended there."""
    out = read_batches(spark, f"{work_root}/batches",
                       "playlist_id string, batch_no int, n_songs int, first_id string, batch_id bigint")
    latest = (read_batches(spark, f"{work_root}/walked", WALKED_SCHEMA).groupBy("playlist_id")
              .agg(F.max("batch_id").alias("batch_id"), F.max_by("ended", "batch_id").alias("ended")))
    return (out.join(latest.where("ended"), ["playlist_id", "batch_id"], "left_semi")
            .select("playlist_id", "batch_no", "n_songs", "first_id"))


def stream_page_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the logged replies; every batch of every playlist whose chain ended."""
    root = scratch_path(spark, "page-ingest")
    page_ingest_stream(spark, tables.table_path(base_dir, "playlist_pages"),
                       tables.read_landed_objects(spark, base_dir), root)
    return emitted_batches(spark, root)
