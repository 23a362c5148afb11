"""Which uris are releases of the same recording."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.components import connected_components
from rillet.session import write_once
from rillet.sources import tables

NEAR_MS = 2000
GRAM = 3


def plain_title(name: str) -> Column:
    """The name in lower case with single blanks, without what follows a dash or an opening bracket."""
    tidy = F.regexp_replace(F.trim(F.lower(name)), " +", " ")
    return F.regexp_replace(tidy, r"(?s)( - | \().*", "")


def title_keys(title: str) -> list[int]:
    """Keys of which two titles share at least one if a tenth of the longer one's characters, or fewer, differ.

    An edit changes at most GRAM of a title's runs of GRAM characters.  With e edits, two titles therefore
    share one of their first GRAM * e + 1 runs in any fixed order that counts repeated runs apart; here the
    order of their hashes.
    """
    edits = len(title) // 9  # the other title may be longer by a ninth
    seen, runs = Counter(), []
    for at in range(len(title) - GRAM + 1):
        run = title[at:at + GRAM]
        seen[run] += 1
        runs.append(xxhash.xxh3_64_intdigest(f"{run}{seen[run]}") >> 1)
    return sorted(runs)[:GRAM * edits + 1]


def _add_keys(batches):
    for batch in batches:
        yield batch.append_column("keys", pa.array([title_keys(title.as_py()) for title in batch["title"]], pa.list_(pa.int64())))


def release_links(versions: DataFrame) -> DataFrame:
    """``a, b`` uris that link all releases of a recording, without listing every pair of them.

    Releases of one artist and title whose lengths fall into one slot of two seconds match each other, so
    they form a cell and are linked to one of its uris only.  Cells of the same or the next slot match if the gap
    between their nearest lengths is small enough and their titles are similar.
    """
    credits = (versions.select("uri", plain_title("name").alias("title"), "duration_ms", F.explode("artist_ids").alias("artist"))
               .where("artist IS NOT NULL AND title <> '' AND duration_ms IS NOT NULL").distinct()
               .withColumn("slot", F.floor(F.col("duration_ms") / NEAR_MS)))
    cell = ["artist", "title", "slot"]
    cells = write_once(credits.groupBy(*cell).agg(F.min("uri").alias("uri"), F.min("duration_ms").alias("low"),
                                                  F.max("duration_ms").alias("high")), "release-cells")
    members = credits.join(cells.select(*cell, F.col("uri").alias("b")), cell).select(F.col("uri").alias("a"), "b")

    near = F.col("other_low") - F.col("high") <= NEAR_MS
    later = cells.select("artist", (F.col("slot") - 1).alias("slot"), "title", F.col("uri").alias("b"), F.col("low").alias("other_low"))
    same_title = cells.join(later, cell).where(near).select(F.col("uri").alias("a"), "b")

    # Shorter titles must be equal.
    long_titles = cells.where(F.length("title") >= 9).mapInArrow(
        _add_keys, "artist string, title string, slot long, uri string, low long, high long, keys array<long>")
    keyed = write_once(long_titles.withColumn("key", F.explode("keys")).drop("keys"), "title-keys")
    others = (keyed.select("artist", "key", F.col("title").alias("other"), F.col("uri").alias("b"), F.col("low").alias("other_low"),
                           F.explode(F.array(F.col("slot"), F.col("slot") - 1)).alias("slot"), F.col("slot").alias("other_slot")))
    spelled = (keyed.join(others, ["artist", "key", "slot"])
               .where((F.col("title") != F.col("other")) & ((F.col("slot") == F.col("other_slot")) | near))
               .select("title", "other", F.col("uri").alias("a"), "b").distinct())
    similar = F.levenshtein("title", "other") * 10 <= F.greatest(F.length("title"), F.length("other"))
    return members.unionByName(same_title).unionByName(spelled.where(similar).select("a", "b"))


def group_same_recordings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every uri with the smallest uri of its recording, and how many releases that recording has."""
    versions = tables.read_table(spark, base_dir, "song_versions")
    groups = connected_components(release_links(versions)).select(F.col("node").alias("uri"), F.col("component").alias("recording"))
    named = write_once(versions.select("uri").distinct().join(groups, "uri", "left")
                       .select("uri", F.coalesce("recording", "uri").alias("recording")), "recordings")
    return named.join(named.groupBy("recording").agg(F.count("*").alias("releases")), "recording").select("uri", "recording", "releases")
