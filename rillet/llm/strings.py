"""Remove repeated byte strings by merging Burrows-Wheeler orders column by column.

A full suffix array holds one number per byte of text.  Here only the suffixes at winnowed anchors are
kept: of every `length` bytes the 64-byte run with the least hash is the anchor, so equal strings hold
the same anchor at the same place.  An anchor's block is all that strings around it can cover.

Anchors whose whole block repeats need no further work.  The others' blocks, from all documents, are
merged per anchor: the interleaving is refined one column at a time by a stable partition on the next
byte, which is the Burrows-Wheeler step, and with it the start of each row's common string with its
neighbour.  A row whose common string reaches `length` lies in a repeated interval.  No suffix is
sorted from scratch, and the work grows with the rows, not with their pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.frames import pieces, stored
from rillet.llm.spans import cut_spans, runs, slices, winnowed
from rillet.llm.words import GOLDEN, mixed

ANCHOR_BYTES = 64
SLICE_BYTES = 1 << 20
BAG_ROWS = 8_000
BASE = np.uint64(0x5851F42D4C957F2D)
BACK = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))
NONE = 256


def range_sums(data: np.ndarray):
    """A function giving hashes of byte ranges [start, end), equal for equal content."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(np.full(len(data), BACK)), out=sums[1:])
    powers = np.cumprod(np.full(len(data) + 1, BASE))
    return lambda start, end: mixed((sums[end] - sums[start]) * powers[start])


def _seeds(length: int):
    reach = length - ANCHOR_BYTES

    def seeds(batches):
        for batch in batches:
            for part in slices(batch["doc_id"].to_pylist(), batch["body"].to_pylist(), SLICE_BYTES):
                part = [row for row in part if len(row[1]) >= length]
                if not part:
                    continue
                sizes = np.array([len(text) for _, text in part])
                ends = np.cumsum(sizes)
                data = np.frombuffer(b"".join(text for _, text in part), np.uint8)
                hashed = range_sums(data)
                grams = np.arange(len(data) - ANCHOR_BYTES + 1)
                chosen = winnowed(hashed(grams, grams + ANCHOR_BYTES), reach + 1)
                inside = np.ones(len(data), bool)
                for end in ends:
                    inside[end - length + 1:end] = False
                at = np.unique(chosen[inside[:len(chosen)]])
                doc = np.searchsorted(ends, at, side="right")
                left = np.minimum(reach, at - (ends - sizes)[doc])
                right = np.minimum(length, ends[doc] - at)
                context = hashed(at - left, at + right) + (left * 1000 + right).astype(np.uint64) * GOLDEN
                yield pa.RecordBatch.from_pydict({
                    "anchor": hashed(at, at + ANCHOR_BYTES).view(np.int64), "context": context.view(np.int64),
                    "doc_id": np.array([doc_id for doc_id, _ in part])[doc],
                    "at": (at - (ends - sizes)[doc]).astype(np.int32), "ahead": left.astype(np.int32),
                    "after": right.astype(np.int32)})
    return seeds


def _blocks(length: int):
    reach = length - ANCHOR_BYTES

    def blocks(batches):
        for batch in batches:
            for doc_id, body, places in zip(batch["doc_id"], batch["body"], batch["places"], strict=True):
                text, at = body.as_py(), places.values.field(1).to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "anchor": places.values.field(0), "doc_id": pa.array([doc_id.as_py()] * len(at), pa.int64()),
                    "at": places.values.field(1),
                    "block": pa.array([text[max(0, x - reach):x + length] for x in at], pa.binary())})
    return blocks


def repeated_windows(rows: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Flags [row, start] of the strings of `length` columns that another row of the group has too.

    `rows` holds one symbol per column, NONE where a row has none; `groups` must be sorted.
    """
    count, width = rows.shape
    hits = np.zeros((count, width - length + 1), bool)
    order = np.arange(count)
    columns = np.ascontiguousarray(rows.T)
    # common[i]: first column of the string that rows order[i-1] and order[i] share up to here
    common = np.where(np.diff(groups, prepend=-1) != 0, width + 1, 0)
    for column in range(width):
        symbols = columns[column][order]
        keys = groups * (NONE + 1) + symbols
        moved = np.argsort(keys, kind="stable")
        keys, order = keys[moved], order[moved]
        fresh = np.ones(count, bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (symbols[moved[1:]] == NONE)
        last = np.append(common, 0)
        common = last[moved]
        apart = np.flatnonzero(~fresh[1:] & (moved[1:] != moved[:-1] + 1)) + 1
        if len(apart):
            edges = np.stack([moved[apart - 1] + 1, moved[apart] + 1], axis=1).ravel()
            common[apart] = np.maximum.reduceat(last, edges)[::2]
        common[fresh] = column + 1
        start = column - length + 1
        if start >= 0:
            same = common <= start
            same[:-1] |= same[1:]
            hits[order[same], start] = True
    return hits


def _merge(length: int):
    reach = length - ANCHOR_BYTES

    def merge(table: pa.Table) -> pa.Table:
        _, groups = np.unique(table["anchor"].to_numpy(), return_inverse=True)
        order = np.argsort(groups, kind="stable")
        places, docs = table["at"].to_numpy()[order], table["doc_id"].to_numpy()[order]
        blocks = table["block"].combine_chunks()
        rows = np.full((len(order), reach + length), NONE, np.int16)
        for row, i, at in zip(rows, order.tolist(), places.tolist(), strict=True):
            block = np.frombuffer(blocks[i].as_py(), np.uint8)
            first = max(0, reach - at)
            row[first:first + len(block)] = block
        hits = repeated_windows(rows, groups[order], length)
        flat = np.zeros((len(order), hits.shape[1] + 1), bool)
        flat[:, :-1] = hits
        begins, ends = runs(flat.ravel())
        row = begins // flat.shape[1]
        shift = places[row] - reach - row * flat.shape[1]
        return pa.table({"doc_id": docs[row], "start": (begins + shift).astype(np.int32),
                         "end": (ends - 1 + length + shift).astype(np.int32)})
    return merge


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """Byte spans (doc_id, start, end) of the (doc_id, body) rows whose strings occur elsewhere too."""
    kind = "anchor long, context long, doc_id long, at int, ahead int, after int"
    seeds = stored(rows.mapInArrow(_seeds(length), kind), "anchors")
    classes = stored(seeds.groupBy("anchor", "context").agg(
        F.count("*").alias("members"), F.min(F.struct("doc_id", "at")).alias("first")), "anchor-classes")
    whole = (seeds.join(classes.where("members > 1"), ["anchor", "context"], "left_semi")
             .where(F.col("ahead") + F.col("after") >= length)
             .select("doc_id", (F.col("at") - F.col("ahead")).alias("start"), (F.col("at") + F.col("after")).alias("end")))
    contested = classes.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_ones = stored(classes.join(contested, "anchor", "left_semi").select("anchor", "first.*"), "open-anchors")
    bags = pieces(open_ones.count(), BAG_ROWS)
    places = open_ones.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "at")).alias("places"))
    merged = (rows.join(places.hint("shuffle_hash"), "doc_id").select("doc_id", "body", "places")
              .mapInArrow(_blocks(length), "anchor long, doc_id long, at int, block binary")
              .groupBy(F.pmod("anchor", F.lit(bags)).alias("bag"))
              .applyInArrow(_merge(length), "doc_id long, start int, end int"))
    return whole.unionByName(merged)


def drop_repeated_strings(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts anywhere else.

    Matches stay inside documents but may overlap and may lie in the same one; strings are judged on the
    input.  Returns one row per input row: doc_id, n_bytes, n_removed, n_spans and kept (the remaining
    bytes).  Null texts count as empty; shorter texts and rows without an id stay as they are.  Ids must
    be unique: rows repeating one share what is found in each.  Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("body"))
    spans = repeated_spans(rows.where("doc_id IS NOT NULL"), length)
    return cut_spans(rows, spans, words=False).withColumnRenamed("n_all", "n_bytes")
