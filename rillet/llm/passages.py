"""Remove passages that appeared earlier, by seed and extend.

Seeds are winnowed anchors: in every stretch of `window` words the six-word run with the least hash is
the anchor, so two equal stretches always hold the same anchor at the same place.  Documents meet on
anchors.  Each occurrence brings the stretches that extend its anchor to the left and right, and
stretches that occurred earlier are marked; overlapping ones join into maximal repeats.

Stretches that repeat inside one slice of documents are settled there, so a passage that a third of
all documents share is sent once per slice.  An anchor with very many different surroundings is split
by stretch, so no task gets more than about `TASK_WINDOWS` of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.spans import cut_spans, runs, slices, winnowed
from rillet.llm.words import GOLDEN, mixed, run_hashes, word_hashes

ANCHOR_WORDS = 6
SLICE_BYTES = 8 << 20
CELLS = 1 << 12
TASK_WINDOWS = 2_000_000
SEED = np.dtype([("anchor", "<u8"), ("doc_id", "<i8"), ("start", "<u4"), ("count", "<u4")])
SPAN = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])
PIECE = "bag long, seeds binary, stretches binary, settled binary"


def _later(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray):
    """First occurrences, and flags of those that come after an equal key; input in document order."""
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    at = first[which]
    return first, (docs[at] != docs) | (starts[at] != starts)


def _spans(docs: np.ndarray, starts: np.ndarray, flags: np.ndarray, window: int) -> np.ndarray:
    """Word spans covered by the flagged stretches, consecutive ones joined."""
    docs, starts = docs[flags], starts[flags]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(docs)) - 1
    out = np.zeros(len(begins), SPAN)
    if len(begins):
        out["doc_id"], out["start"], out["end"] = docs[begins], starts[begins], starts[ends] + window
    return out


def _stretches(part: list, window: int):
    """Stretches of one slice that did not occur earlier in it, and the spans settled here."""
    part.sort(key=lambda row: row[0])
    hashes = [word_hashes(text.split()) for _, text in part]
    sizes = np.array([len(h) for h in hashes])
    words = np.concatenate(hashes)
    counts = np.maximum(sizes - window + 1, 0)
    which = np.repeat(np.arange(len(part)), counts)
    starts = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = starts + (np.cumsum(sizes) - sizes)[which]
    docs = np.array([doc_id for doc_id, _ in part])[which]
    keys = run_hashes(words, window)[places]
    first, later = _later(keys, docs, starts)
    sent = np.sort(first)
    seeds = run_hashes(words, ANCHOR_WORDS)
    anchors = seeds[winnowed(seeds, window - ANCHOR_WORDS + 1)[places[sent]]]
    return anchors, docs[sent], starts[sent], keys[sent], _spans(docs, starts, later, window)


def _parts(batches, window: int):
    for batch in batches:
        for part in slices(batch["doc_id"].to_pylist(), batch["body"].to_pylist(), SLICE_BYTES):
            yield _stretches(part, window)


def _load(window: int):
    def load(batches):
        total = np.zeros(CELLS, np.int64)
        for anchors, *_ in _parts(batches, window):
            total += np.bincount((anchors >> np.uint64(52)).astype(np.int64), minlength=CELLS)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(cells), "stretches": pa.array(total[cells])})
    return load


def _send(window: int, first_bag: np.ndarray, shares: np.ndarray):
    def send(batches):
        for anchors, docs, starts, keys, settled in _parts(batches, window):
            if not len(keys):  # all texts are shorter than the window
                continue
            cells = (anchors >> np.uint64(52)).astype(np.int64)
            bags = first_bag[cells] + (keys % shares[cells].astype(np.uint64)).astype(np.int64)
            order = np.argsort(bags, kind="stable")
            bags, anchors, docs, starts, keys = (x[order] for x in (bags, anchors, docs, starts, keys))
            new = np.ones(len(bags), bool)
            new[1:] = ((bags[1:] != bags[:-1]) | (anchors[1:] != anchors[:-1]) | (docs[1:] != docs[:-1])
                       | (starts[1:] != starts[:-1] + 1))
            begins = np.flatnonzero(new)
            seeds = np.zeros(len(begins), SEED)
            seeds["anchor"], seeds["doc_id"], seeds["start"] = anchors[begins], docs[begins], starts[begins]
            seeds["count"] = np.diff(np.append(begins, len(bags)))
            stretches = np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, :6]
            cuts = np.flatnonzero(np.diff(bags, prepend=-1))
            rows = {"bag": bags[cuts], "seeds": [], "stretches": [], "settled": [b""] * len(cuts)}
            for lo, hi in zip(cuts, np.append(cuts[1:], len(bags)), strict=True):
                a, b = np.searchsorted(begins, [lo, hi])
                rows["seeds"].append(seeds[a:b].tobytes())
                rows["stretches"].append(stretches[lo:hi].tobytes())
            if len(cuts):
                rows["settled"][0] = settled.tobytes()
            yield pa.RecordBatch.from_pydict({"bag": pa.array(rows["bag"], pa.int64()), **{
                name: pa.array(rows[name], pa.binary()) for name in ("seeds", "stretches", "settled")}})
    return send


def _extend(window: int):
    def extend(table: pa.Table) -> pa.Table:
        """Compare the stretches around anchors that meet here."""
        seeds = np.frombuffer(b"".join(table["seeds"].to_pylist()), SEED)
        stretches = np.frombuffer(b"".join(table["stretches"].to_pylist()), np.uint8).reshape(-1, 6)
        settled = np.frombuffer(b"".join(table["settled"].to_pylist()), SPAN)
        _, which, met = np.unique(seeds["anchor"], return_inverse=True, return_counts=True)
        order = np.lexsort((seeds["start"], seeds["doc_id"]))
        order = order[met[which[order]] > 1]
        counts = seeds["count"].astype(np.int64)
        begins = (np.cumsum(counts) - counts)[order]
        seeds = seeds[order]
        counts = seeds["count"].astype(np.int64)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        places = np.repeat(begins, counts) + within
        keys = np.zeros((len(places), 8), np.uint8)
        keys[:, :6] = stretches[places]
        keys = keys.view(np.uint64).ravel() + mixed(np.repeat(seeds["anchor"], counts)) * GOLDEN
        docs, starts = np.repeat(seeds["doc_id"], counts), np.repeat(seeds["start"].astype(np.int64), counts) + within
        found = _spans(docs, starts, _later(keys, docs, starts)[1], window) if len(keys) else settled[:0]
        spans = np.concatenate([settled, found])
        return pa.table({name: np.ascontiguousarray(spans[name]) for name in ("doc_id", "start", "end")})
    return extend


def repeated_spans(rows: DataFrame, window: int) -> DataFrame:
    """Word spans (doc_id, start, end) of the (doc_id, body) rows that appeared earlier."""
    loads = rows.mapInArrow(_load(window), "cell long, stretches long").groupBy("cell").agg(F.sum("stretches"))
    total = np.zeros(CELLS, np.int64)
    for cell, stretches in loads.collect():  # at most CELLS rows
        total[cell] = stretches
    # Light cells share a bag; a heavy one is split over several.
    shares = np.maximum(1, -(-total // TASK_WINDOWS))
    bag_of_light = np.cumsum(np.where(shares == 1, total, 0)) // TASK_WINDOWS
    heavy = np.where(shares > 1, shares, 0)
    first_bag = np.where(shares > 1, bag_of_light[-1] + 1 + np.cumsum(heavy) - heavy, bag_of_light)
    return (rows.mapInArrow(_send(window, first_bag, shares), PIECE)
            .groupBy("bag").applyInArrow(_extend(window), "doc_id long, start int, end int"))


def drop_repeated_passages(docs: DataFrame, window: int = 20, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """Remove every word covered by `window` consecutive words that also start earlier.

    Earlier means in a document with a smaller id, or further ahead in the same one; windows are judged
    on the input.  Returns one row per input row: doc_id, n_words, n_removed and kept (the other words
    joined by one blank, as UTF-8 bytes).  Null texts count as empty; texts shorter than the window and
    rows without an id stay as they are.  A row repeating another's id and text is the same place twice,
    not a later one.  Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("body"))
    spans = repeated_spans(rows.where("doc_id IS NOT NULL"), window)
    return cut_spans(rows, spans, words=True).select("doc_id", F.col("n_all").alias("n_words"), "n_removed", "kept")
