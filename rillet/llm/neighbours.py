"""Approximate nearest neighbours by cross-polytope hashing with exact reranking.

Vectors are padded to a power of two and turned by pseudo-rotations (three rounds of random signs and
a fast Hadamard transform).  A turned unit vector is filed under the signed axis it is nearest to, in
each of several tables.  A query probes the signed axes it is nearest to; all vectors filed there are
compared with it exactly, in matrix products of bounded size.

Largest inner product becomes smallest angle by one extra coordinate that lifts every vector to the
length of the longest one of about its length, so a few long vectors do not make all others look alike.
Lengths that few vectors have are compared with every query, and so are all vectors with a query that
found too few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.frames import stored

BLOCK_ROWS = 20_000
QUERY_ROWS = 5_000
FEW_ROWS = 1_000
FILED = "tab int, axis int, vec_id long, vector array<double>"


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """A pseudo-rotation of the rows; the width must be a power of two."""
    random = np.random.default_rng(table)
    width = vectors.shape[1]
    for _ in range(3):
        vectors = vectors * random.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = vectors.reshape(len(vectors), -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            vectors, half = vectors.reshape(len(vectors), width), half * 2
        vectors = vectors / np.sqrt(width)
    return vectors


def signed_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The `probes` nearest signed axes of each row, nearest first: 2 * axis, plus 1 if negative."""
    turned = rotated(vectors, table)
    heights = np.stack([turned, -turned], axis=2).reshape(len(turned), -1)
    return np.argsort(-heights, axis=1, kind="stable")[:, :probes]


def _filed(longest: dict[int, float] | None, tables: int, probes: int):
    """Give each vector its (tab, axis) addresses.

    `longest` holds the greatest length in each range of lengths for stored vectors, None for queries.
    """
    def filed(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            vectors = np.stack([v.values.to_numpy() for v in batch["vector"]])
            room = 1 << int(vectors.shape[1]).bit_length()
            lifted = np.zeros((len(vectors), room))
            norms = np.linalg.norm(vectors, axis=1)
            if longest is not None:
                most = np.array([longest[at] for at in batch["lengths"].to_pylist()])
                lifted[:, :vectors.shape[1]] = vectors / most[:, None]
                lifted[:, -1] = np.sqrt(np.maximum(0.0, 1 - (norms / most) ** 2))
            else:
                lifted[:, :vectors.shape[1]] = vectors / norms[:, None]
            for table in range(tables):
                axes = signed_axes(lifted, table, probes)
                at = np.repeat(np.arange(len(vectors)), axes.shape[1])
                rows = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), table, np.int32)), pa.array(axes.ravel().astype(np.int32)),
                     rows["vec_id"], rows["vector"]], ["tab", "axis", "vec_id", "vector"])
    return filed


def best_matches(scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int):
    """(row, column) of each row's k best columns, ties to smaller ids, the query's own id left out."""
    scores = np.where(query_ids[:, None] == ids[None, :], -np.inf, scores)
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k, None]
        rows, columns = np.nonzero((scores >= least) & (scores > -np.inf))
    else:
        rows, columns = np.nonzero(scores > -np.inf)
    order = np.lexsort((ids[columns], -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    starts = np.searchsorted(rows, np.arange(len(scores)))
    keep = np.arange(len(rows)) - starts[rows] < k
    return rows[keep], columns[keep]


def _match(k: int):
    def match(stored_part: pa.Table, query_part: pa.Table) -> pa.Table:
        ids, query_ids = stored_part["vec_id"].to_numpy(), query_part["vec_id"].to_numpy()
        rows = columns = np.zeros(0, np.int64)
        scores = np.zeros(0)
        if len(ids) and len(query_ids):
            vectors = np.stack([v.values.to_numpy() for v in stored_part["vector"]])
            queries = np.stack([v.values.to_numpy() for v in query_part["vector"]])
            found = []
            for start in range(0, len(queries), 256):
                r, c = best_matches(queries[start:start + 256] @ vectors.T, query_ids[start:start + 256], ids, k)
                found.append((r + start, c))
            rows, columns = (np.concatenate(part) for part in zip(*found, strict=True))
            scores = np.einsum("ij,ij->i", queries[rows], vectors[columns])
        return pa.table({"query_id": query_ids[rows], "vec_id": ids[columns], "score": scores})
    return match


def usable_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Rows with an id and a vector that is not null, empty or zero and has only finite numbers."""
    value = F.col("vector")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0)))


def compared(filed: DataFrame, probing: DataFrame, k: int) -> DataFrame:
    """The k best (query_id, vec_id, score) of each query and address, each pair once."""
    # An axis with many vectors or queries is split into blocks; every block of one meets each of the other.
    loads = (filed.groupBy("tab", "axis").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
             .join(probing.groupBy("tab", "axis").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("turns")),
                   ["tab", "axis"]))
    place, turn = (F.pmod(F.xxhash64("vec_id"), F.col(c)).cast("int") for c in ("parts", "turns"))
    every = {c: F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("parts", "turns")}
    left = filed.join(loads, ["tab", "axis"]).withColumn("part", place).withColumn("turn", every["turns"])
    right = probing.join(loads.toDF(*loads.columns), ["tab", "axis"]).withColumn("turn", turn).withColumn("part", every["parts"])
    group = ["tab", "axis", "part", "turn"]
    return (left.groupBy(*group).cogroup(right.groupBy(*group))
            .applyInArrow(_match(k), "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))


def together(vectors: DataFrame) -> DataFrame:
    """All vectors under one address of its own, where each meets every query."""
    return vectors.select(F.lit(-1).alias("tab"), F.lit(0).alias("axis"), "vec_id", "vector")


def nearest_neighbours(base: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id",
                       vector: str = "embedding", tables: int = 8, probes: int = 32) -> DataFrame:
    """The k vectors of `base` with the largest inner product found for each query.

    Returns query_id, rank (from 1), vec_id, score (the inner product in double precision); ties go to
    the smaller vec_id, and a query never finds its own id.  With fewer than k candidates a query gets
    them all.  Vectors that are null, empty, zero or hold a null or non-finite number take no part, nor
    do rows without an id.  All vectors must have one length.  More tables or probes find more of the
    true neighbours at more comparisons.
    """
    data, asked = usable_vectors(base, vec_id, vector), usable_vectors(queries, vec_id, vector)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    # Four ranges for each doubling of the length; halves keep lengths of about a power of two together.
    data = data.withColumn("norm", norm).withColumn(
        "lengths", F.coalesce(F.floor(F.log2("norm") * 4 + 0.5).cast("int"), F.lit(-(1 << 31))))
    ranges = data.groupBy("lengths").agg(F.max("norm").alias("longest"), F.count("*").alias("members")).collect()
    few = [r.lengths for r in ranges if r.members <= max(k, FEW_ROWS)]
    longest = {r.lengths: r.longest or 1.0 for r in ranges}
    filed = data.where(~F.col("lengths").isin(few)).mapInArrow(_filed(longest, tables, 1), FILED)
    probing = asked.mapInArrow(_filed(None, tables, probes), FILED)
    if few:
        filed = filed.unionByName(together(data.where(F.col("lengths").isin(few))))
        probing = probing.unionByName(together(asked))
    found = compared(stored(filed, "filed-vectors"), stored(probing, "probing-queries"), k)
    if len(few) < len(ranges):
        found = stored(found, "found-neighbours")
        enough = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
        lacking = stored(asked.join(enough, "vec_id", "left_anti"), "lacking-queries")
        if not lacking.isEmpty():
            found = (found.unionByName(compared(together(data), together(lacking), k))
                     .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
