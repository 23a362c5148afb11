"""Quality score by nearest-neighbour voting among labelled documents in a latent-semantic space.

A text is described by the counts of three-character patterns over sixteen character kinds (letters,
capitals, digits, spaces, marks and so on) and by the share of words that repeat the word before.
These terms say how a text is written, whatever its language.  A singular value decomposition of the
labelled sample gives the latent space; every document is compared with every labelled vector in
blocked matrix products, and the nearest labelled documents vote, weighted by cosine similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rillet.llm.frames import received, send

KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!", "|",
         "#$%&*@^~+=", "\"'`()[]{}<>", "-_/\\:;?"]
BLOCK = 512


def _kind_table() -> np.ndarray:
    """Kind of every byte: KINDS in order, then other ASCII, UTF-8 lead bytes of Latin and of other
    scripts, and continuation bytes."""
    table = np.full(256, len(KINDS), np.int64)
    for kind, characters in enumerate(KINDS):
        table[list(characters.encode())] = kind
    table[0xC2:0xC4], table[0xC4:], table[0x80:0xC0] = 13, 14, 15
    return table


KIND_OF = _kind_table()
TERMS = 16 ** 3 + 1


def describe(texts: list[bytes | None]) -> np.ndarray:
    """Square roots of the terms' shares, one row per text; all zero for a text of under three bytes."""
    out = np.zeros((len(texts), TERMS), np.float32)
    for row, text in zip(out, texts, strict=True):
        kinds = KIND_OF[np.frombuffer(text or b"", np.uint8)]
        if len(kinds) < 3:
            continue
        row[:-1] = np.bincount(kinds[:-2] * 256 + kinds[1:-1] * 16 + kinds[2:], minlength=TERMS - 1) / (len(kinds) - 2)
        words = text.split()
        row[-1] = sum(map(eq, words, words[1:])) / max(1, len(words))
    return np.sqrt(out)


@dataclass(frozen=True)
class NeighbourVote:
    """A fitted model: the latent space, and the labelled documents' unit vectors and labels there."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, described: np.ndarray) -> np.ndarray:
        latent = (described - self.centre) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, described: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled documents."""
        if len(self.labels) == 0:
            return np.full(len(described), 0.5)
        cosines = self.embed(described) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6).astype(np.float64)
        return np.clip((weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1), 0.0, 1.0)


def fit(described: np.ndarray, labels: np.ndarray, dimensions: int = 24, neighbours: int = 15) -> NeighbourVote:
    """Fit the latent space; `described` serves as working memory and comes back as it was."""
    if len(labels) == 0:
        return NeighbourVote(np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32),
                             np.zeros((0, 1), np.float32), labels, neighbours)
    centre = described.mean(axis=0)
    described -= centre
    values, left = np.linalg.eigh(described @ described.T)
    top = np.argsort(-values)[:dimensions]
    axes = described.T @ left[:, top] / np.sqrt(np.maximum(values[top], 1e-9))
    described += centre
    model = NeighbourVote(centre, axes.astype(np.float32), np.zeros((0, 1), np.float32), labels, neighbours)
    return NeighbourVote(centre, model.axes, model.embed(described), labels, neighbours)


def _describe(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            rows = [row.tobytes() for row in describe(part["body"].to_pylist()).astype(np.float16)]
            yield pa.RecordBatch.from_pydict({"label": part["label"], "terms": pa.array(rows, pa.binary())})


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
          rows_per_label: int = 1000) -> NeighbourVote:
    """Fit on at most `rows_per_label` labelled documents of each label, chosen by a hash of the id.

    The bound holds for the labelled ids, so the sample is small enough to broadcast and to reach the
    driver (at most 2 * rows_per_label * 8 KB).  Labels other than 0 and 1 are ignored.
    """
    ids = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).dropna()
    chosen = [ids.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label)
              for value in (0, 1)]
    bodies = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("body"))
    sample = (bodies.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("label", "body")
              .mapInArrow(_describe, "label int, terms binary").toArrow())
    terms = np.empty((sample.num_rows, TERMS), np.float32)
    for row, packed in zip(terms, sample["terms"], strict=True):
        row[:] = np.frombuffer(packed.as_buffer(), np.float16)
    return fit(terms, sample["label"].to_numpy().astype(np.float64))


def _scored(rows: DataFrame, model: NeighbourVote) -> DataFrame:
    """Add `score` to rows whose column `body` holds the text as bytes."""
    sent = send(rows, model)

    def score(batches):
        vote = received(sent)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                scores = vote.score(describe(part["body"].to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, "score"])

    return rows.mapInArrow(score, StructType([*rows.schema, StructField("score", DoubleType())]))


def score_documents(docs: DataFrame, model: NeighbourVote, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) for every row: 0 to 1, higher for likelier label 1.

    Null and empty texts are scored like any other: with nothing to describe them they get the vote of
    the labelled documents nearest to a blank page.  Without any labelled document every score is 0.5.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("body"))
    return _scored(rows, model).select("doc_id", "score")


def keep_above(docs: DataFrame, model: NeighbourVote, least: float, text: str = "text") -> DataFrame:
    """The rows of `docs`, unchanged, whose text scores `least` or more."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(text).cast("binary").alias("body"))
    return _scored(rows, model).where(F.col("score") >= least).select("doc.*")
