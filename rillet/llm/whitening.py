"""Whitened leading components of embeddings.

Entries become whole numbers first, so counts, sums and distances from the mean are exact and the same on
any number of executors.  Tasks reduce their vectors to one matrix of second moments each; Spark adds these
up, and only the sum, as large as the square of a vector's length, reaches the driver for its eigenvectors
(see `spectrum`).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.spectrum import leading_eigenpairs

SCALE, SHIFT = 1024, 100_000
ROWS = 4096


def _whole_numbers(column: pa.Array, size: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).astype(np.int64).reshape(-1, size) + SHIFT


def _added(vectors: DataFrame, size: int, kind: str, summary: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `summary` over all blocks of vectors: added up in each task, then by Spark."""
    def add(batches):
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = summary(_whole_numbers(batch.slice(start, ROWS)["vector"], size)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})

    rows = (vectors.select("vector").mapInArrow(add, f"at long, value {kind}")
            .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toArrow())
    return rows["value"].to_numpy()


def _exact_squares(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Per row the sum of (n * x - sums) ** 2, null beyond 64 bits."""
    largest = int(np.abs(x).max(initial=0)) * n + int(np.abs(sums).max(initial=0))
    if largest ** 2 * max(1, len(sums)) >= 1 << 63:
        x, sums = x.astype(object), sums.astype(object)
        # The rough bound may be far off, so each row is judged by its own exact value.
        return [total if total < 1 << 63 else None for total in ((n * x - sums) ** 2).sum(axis=1).tolist()]
    return ((n * x - sums) ** 2).sum(axis=1).tolist()


def whiten(vectors: DataFrame, components: int = 8, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Project all vectors on their leading principal components, scaled to unit variance.

    An entry c counts as floor(1024 * c) + 100000.  Returns one row per vector and component: vec_id,
    component (from 1, by falling variance), n (vectors fitted), deviation (the exact sum over dimensions of
    (n * x - column sum) ** 2, null beyond 64 bits), whitened, explained (share of the whole variance) and
    identity_error (how far the covariance of all whitened values is from the identity, at most).

    Vectors that are null, empty, or hold entries that are null, not finite or beyond 2 ** 43 take no part, nor
    do those of another length than most (the longest of equally frequent ones).  Repeated rows count each time and are all
    returned.  Components without variance are left out, so equal vectors and empty tables give no rows.
    """
    sound = F.forall(embedding, lambda c: F.coalesce(F.abs(c.cast("double")) < float(1 << 43), F.lit(False)))
    known = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("vector")).where(sound)
    lengths = known.groupBy(F.size("vector").alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size"))
    most = lengths.first()
    schema = (f"vec_id {known.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if most is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = most["size"], most["count"]
    known = known.where(F.size("vector") == size)

    sums = _added(known, size, "long", lambda x: x.sum(axis=0))
    near = (sums + n // 2) // n
    rest = (sums - n * near) / n

    def centred(x):
        return (x - near) - rest

    covariance = _added(known, size, "double", lambda x: centred(x).T @ centred(x)).reshape(size, size) / n
    values, axes = leading_eigenpairs((covariance + covariance.T) / 2, components)
    count = len(values)
    if count == 0:
        return vectors.sparkSession.createDataFrame([], schema)
    explained = values / np.trace(covariance)
    scaled = axes / np.sqrt(values)

    means = _added(known, size, "double", lambda x: (centred(x) @ scaled).sum(axis=0)) / n

    def spread(x):
        w = centred(x) @ scaled - means
        return w.T @ w

    error = float(np.abs(_added(known, size, "double", spread).reshape(count, count) / n - np.eye(count)).max())

    def project(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                x = _whole_numbers(part["vector"], size)
                each = np.repeat(np.arange(len(x)), count)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": part["vec_id"].take(pa.array(each)),
                    "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(len(each), n)),
                    "deviation": pa.array(_exact_squares(x, n, sums), pa.int64()).take(pa.array(each)),
                    "whitened": pa.array((centred(x) @ scaled).ravel()),
                    "explained": pa.array(np.tile(explained, len(x))),
                    "identity_error": pa.array(np.full(len(each), error))})

    return known.mapInArrow(project, schema)
