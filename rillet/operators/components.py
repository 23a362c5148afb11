"""Connected components of a graph given as pairs, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import write_once


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links; component is the smallest node reached.

    Each round every node picks the neighbour (or itself) with the least priority, and the nodes are
    merged into their picks.  Round one orders by id, so stars collapse at once; later rounds order by
    a fresh hash, which shrinks chains by a constant share whatever their shape.  The picks are
    partially aggregated, so a node with a third of all links is no burden.
    """
    edges = write_once(links.select("a", "b").where("a <> b").distinct(), "links")
    labels, turn = None, 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = (lambda c: F.col(c)) if turn == 0 else (lambda c: F.xxhash64(c, F.lit(turn)))
        picks = write_once(
            both.groupBy("a").agg(F.min(F.struct(order("b").alias("p"), F.col("b").alias("to"))).alias("best"))
            .select(F.col("a").alias("node"), F.when(order("a") <= F.col("best.p"), F.col("a"))
                    .otherwise(F.col("best.to")).alias("to")), "picks")
        left = picks.select(F.col("node").alias("a"), F.col("to").alias("x"))
        right = picks.select(F.col("node").alias("b"), F.col("to").alias("y"))
        edges = write_once(edges.join(left, "a").join(right, "b").where("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        if labels is None:
            labels = picks.select("node", F.col("to").alias("label"))
        else:
            moved = picks.select(F.col("node").alias("label"), "to")
            labels = write_once(labels.join(moved, "label", "left")
                            .select("node", F.coalesce("to", "label").alias("label")), "labels")
        turn += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).where("false")
    least = labels.groupBy("label").agg(F.min(F.least("node", "label")).alias("component"))
    return labels.join(least, "label").select("node", "component")
