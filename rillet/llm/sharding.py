"""Shard documents by descending a weighted hash tree: region, rack, shard.

At each level every child draws a hashed exponential number divided by its weight (its number of
shards), and the least draw wins, so a child receives rows in proportion to its weight.  When a
weight changes, only rows whose least draw changes move, and they move inside or into that subtree.
A shard added as a region of its own takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.frames import pieces, stored, whole_text

SLOT_ROWS = 100_000
Tree = list[list[list[int]]]


def hash_tree(shards: int, racks: int = 2, rack_shards: int = 4) -> Tree:
    """Shard numbers 0 to shards - 1 by region and rack, filled in order."""
    numbers = list(range(shards))
    rows = [numbers[i:i + rack_shards] for i in range(0, shards, rack_shards)]
    return [rows[i:i + racks] for i in range(0, len(rows), racks)]


def grown(tree: Tree) -> Tree:
    """The tree with one more shard, in a new region, so that no other subtree's weight changes."""
    return [*tree, [[sum(len(rack) for region in tree for rack in region)]]]


def _literal(nested) -> Column:
    return F.array(*map(_literal, nested)) if isinstance(nested, list) else F.lit(nested)


def _winner(key: Column, place: list[Column], weights: Column) -> Column:
    """Index of the child with the least weighted draw; `place` names the parent."""
    def draw(weight: Column, child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, *place, child), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.ln(uniform) / weight).alias("draw"), child.alias("child"))
    return F.array_min(F.transform(weights, draw))["child"]


def shard_of(df: DataFrame, key: str, tree: Tree, name: str) -> DataFrame:
    """Add the column `name`: the shard that the tree gives to `key`."""
    racks = [[len(rack) for rack in region] for region in tree]
    region, rack = f"{name}_region", f"{name}_rack"
    shards = F.get(F.get(_literal(tree), F.col(region)), F.col(rack))
    return (df
            .withColumn(region, _winner(F.col(key), [], _literal([sum(region) for region in racks])))
            .withColumn(rack, _winner(F.col(key), [F.col(region)], F.get(_literal(racks), F.col(region))))
            .withColumn(name, F.get(shards, _winner(F.col(key), [F.col(region), F.col(rack)],
                                                    F.transform(shards, lambda _: F.lit(1)))))
            .drop(region, rack))


def shard_documents(docs: DataFrame, shards: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document in a shard by its id alone, and number the rows of each shard.

    Returns one row per input row: doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law
    (always `key`), shard, slot (gapless from 0 within the shard, in no particular order), and
    grown_shard (the shard if there were one more).  Null texts count as empty; rows without an id are
    placed by their text; rows repeating an id share a shard and get slots of their own.
    """
    body = whole_text(text).cast("binary")
    rows = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 8).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"))
    rows = rows.withColumn("key", F.coalesce(F.xxhash64(F.col("doc_id").cast("string")), "text_crc32"))
    rows = rows.withColumn("key", F.when(F.col("doc_id").isNull(), F.col("text_crc32")).otherwise(F.col("key")))
    tree = hash_tree(shards)
    placed = stored(shard_of(shard_of(rows, "key", tree, "shard"), "key", grown(tree), "grown_shard"), "placed")
    # Slots come from running totals over small buckets, so that no task sorts a whole shard.
    buckets = pieces(placed.count(), SLOT_ROWS)
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
              .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32"))
    return placed.withColumn("within", within).join(starts, ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("start") + F.col("within") - 1).cast("long").alias("slot"), "grown_shard")
