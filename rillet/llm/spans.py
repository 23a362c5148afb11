"""Choosing anchors inside texts, and cutting found spans out of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACES = np.uint64((1 << 26) - 1)
# Windows looked at together; with their width, their places fit into PLACES.
PIECE = 1 << 25


def slices(ids, texts, most_bytes: int):
    """Lists of (id, text) holding about `most_bytes` together; a longer text comes alone."""
    held, size = [], 0
    for doc_id, text in zip(ids, texts, strict=True):
        if held and size + len(text) > most_bytes:
            yield held
            held, size = [], 0
        held.append((doc_id, text))
        size += len(text)
    if held:
        yield held


def winnowed(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of `width` values, the place of its least one, the last of equals.

    The choice depends on the window's own values only, so equal windows choose the same place wherever
    they stand.  Running minima over blocks make the cost independent of the width.  Long texts are worked
    through in overlapping pieces.
    """
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    if count > PIECE:
        return np.concatenate([winnowed(values[start:start + PIECE + width - 1], width) + start
                               for start in range(0, count, PIECE)])
    places = np.arange(len(values), dtype=np.uint64)
    packed = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    packed[:len(values)] = (values & ~PLACES) | (PLACES - places)
    blocks = packed.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:count], ahead[width - 1:width - 1 + count])
    return (PLACES - (least & PLACES)).astype(np.int64)


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def covered(size: int, spans) -> np.ndarray:
    """Flags of the places that any (start, end) span covers."""
    steps = np.zeros(size + 1, np.int32)
    if spans is not None and len(spans):
        np.add.at(steps, spans[:, 0], 1)
        np.add.at(steps, spans[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def cut_spans(rows: DataFrame, spans: DataFrame, words: bool) -> DataFrame:
    """Take the (doc_id, start, end) spans, in words or bytes, out of the (doc_id, body) rows.

    Returns doc_id, n_all, n_removed, n_spans (maximal removed runs) and kept (binary; words are joined
    by one blank).
    """
    def cut(batches):
        for batch in batches:
            out = {name: [] for name in ("n_all", "n_removed", "n_spans", "kept")}
            for body, found in zip(batch["body"], batch["spans"], strict=True):
                text = body.as_py() or b""
                pairs = np.stack([found.values.field(i).to_numpy() for i in (0, 1)], axis=1) if found.is_valid else None
                units = text.split() if words else np.frombuffer(text, np.uint8)
                gone = covered(len(units), pairs)
                out["n_all"].append(len(units))
                out["n_removed"].append(int(gone.sum()))
                out["n_spans"].append(len(runs(gone)[0]))
                if words:
                    out["kept"].append(b" ".join([w for w, g in zip(units, gone.tolist(), strict=True) if not g]))
                else:
                    out["kept"].append(units[~gone].tobytes())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **{
                name: pa.array(values, pa.binary() if name == "kept" else pa.int64())
                for name, values in out.items()}})

    by_doc = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return (rows.join(by_doc.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "body", "spans")
            .mapInArrow(cut, "doc_id long, n_all long, n_removed long, n_spans long, kept binary"))
