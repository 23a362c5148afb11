"""Topic records: unbatching, keys, rejection and first-arrival landing.

A message value is a UTF-8 JSON array of song objects.  Records keep their
arrival position ``(partition, offset, pos)``; a record's landing key is the
last ``:`` segment of its uri.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions import (field_absent, field_json_null, field_text, key_from_path, key_from_uri,
                              record_array, variant_json)

POSITION = ["partition", "offset", "pos"]


def unbatch(messages: DataFrame, keep: tuple = ()) -> DataFrame:
    """One row per array element: ``partition, offset, pos`` and ``record`` (VARIANT).

    A value that is not UTF-8 JSON holding an array fails the job; ``[]`` gives no row.
    """
    return messages.select("partition", "offset", *keep,
                           F.posexplode(record_array("value")).alias("pos", "record"))


def with_keys(records: DataFrame) -> DataFrame:
    """Add ``uri`` (text; NULL when absent or JSON null), ``key`` and ``reason``.

    ``reason`` is ``absent`` (no uri field), ``null`` (uri is JSON null),
    ``empty`` (the key is ``''``) or NULL when the record is usable.
    """
    uri = field_text("record", "uri")
    return (records
            .withColumn("uri", uri)
            .withColumn("key", key_from_uri(F.col("uri")))
            .withColumn("reason",
                        F.when(field_absent("record", "uri"), F.lit("absent"))
                        .when(field_json_null("record", "uri"), F.lit("null"))
                        .when(F.col("key") == "", F.lit("empty"))))


def landed_keys(objects: DataFrame) -> DataFrame:
    """Distinct landing keys carried by object names (one row per key)."""
    return objects.select(key_from_path("path").alias("key")).distinct()


def first_arrivals(keyed: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """For each usable key, the record smallest in ``(partition, offset, pos)``, if the key is not known.

    The winner is chosen with a partially aggregated ``min_by``, so a key
    repeated in a third of all records still reduces inside each map task
    before the shuffle.  Known keys are removed after that reduction.
    """
    usable = keyed.where(F.col("key") != "")
    winners = (usable.groupBy("key")
               .agg(F.min_by(F.struct(*POSITION, variant_json("record").alias("record")),
                             F.struct(*POSITION)).alias("w"))
               .select("key", "w.partition", "w.offset", "w.pos", "w.record"))
    if known is not None:
        winners = winners.join(known, "key", "left_anti")
    return winners


def message_outcomes(messages: DataFrame, keyed: DataFrame, winners: DataFrame) -> DataFrame:
    """Per message: ``written`` (records it lands) and ``duplicate`` (a keyed record did not land).

    Messages without records give 0 and false.  The join is on message
    position, never on key, so a hot key does not gather in one task.
    """
    keyed_per_msg = (keyed.where(F.col("key") != "").groupBy("partition", "offset")
                     .agg(F.count("*").alias("keyed")))
    written = winners.groupBy("partition", "offset").agg(F.count("*").alias("written"))
    return (messages.select("partition", "offset")
            .join(keyed_per_msg, ["partition", "offset"], "left")
            .join(written, ["partition", "offset"], "left")
            .select("partition", "offset",
                    F.coalesce("written", F.lit(0)).cast("bigint").alias("written"),
                    (F.coalesce("keyed", F.lit(0)) > F.coalesce("written", F.lit(0))).alias("duplicate")))
