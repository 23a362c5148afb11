"""Exact deduplication by an exchange of Golomb-coded fingerprints.

Documents are packed into chunks of 64-bit fingerprints.  Each chunk sends every range owner its
sorted distinct fingerprints as a Golomb code (about 45 bits each instead of a text); the owner
answers with one bit per fingerprint: seen elsewhere or not.  Only documents whose bit is set, or
whose fingerprint repeats inside their chunk, are suspects; their bytes are then compared.

A fingerprint that a third of all documents share reaches its owner once per chunk, never once per
document, and the comparison of suspects aggregates before it shuffles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.frames import ascii_lower, pieces, stored, whole_text

CHUNK_ROWS = 1 << 18
OWNER_ROWS = 1 << 20


def golomb_encode(values: np.ndarray) -> bytes:
    """Golomb-Rice code of sorted distinct unsigned 64-bit integers.

    Layout: count (4 bytes), remainder width (1 byte), length of the unary part (4 bytes), the gaps'
    quotients in unary, then their remainders.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(values[-1] // np.uint64(len(values))).bit_length() - 1) if len(values) else 0
    stops = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(stops[-1]) + 1 if len(values) else 0, np.uint8)
    unary[stops] = 1
    rest = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    head, tail = np.packbits(unary), np.packbits(rest.astype(np.uint8))
    return (len(values).to_bytes(4, "little") + bytes([width]) + len(head).to_bytes(4, "little")
            + head.tobytes() + tail.tobytes())


def golomb_decode(code: bytes) -> np.ndarray:
    count, width, size = int.from_bytes(code[:4], "little"), code[4], int.from_bytes(code[5:9], "little")
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(code, np.uint8, size, 9)))[:count]
    quotients = np.diff(stops, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(code, np.uint8, -1, 9 + size), count=count * width).reshape(count, width)
    rest = (bits.astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(width)) + rest, dtype=np.uint64)


def _chunks(batches):
    """Pack (doc_id, fingerprint) rows into one row per CHUNK_ROWS."""
    held, rows = [], 0

    def packed():
        table = pa.Table.from_batches(held).combine_chunks()
        lists = {name: pa.array([table[name].to_numpy()]) for name in ("doc_id", "fingerprint")}
        return pa.RecordBatch.from_pydict({"chunk": pa.array([_chunk_name()]), **lists})

    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= CHUNK_ROWS:
            yield packed()
            held, rows = [], 0
    if rows:
        yield packed()


def _chunk_name() -> str:
    import uuid
    return uuid.uuid4().hex


def _owner_parts(fingerprints: np.ndarray, bits: int):
    """Sorted distinct fingerprints, each one's owner and the value it has there."""
    known, counts = np.unique(fingerprints.view(np.uint64), return_counts=True)
    shift = np.uint64(64 - bits)
    owners = (known >> shift).astype(np.int64) if bits else np.zeros(len(known), np.int64)
    local = known & ((np.uint64(1) << shift) - np.uint64(1)) if bits else known
    return known, counts, owners, local


def _send(bits: int):
    def send(batches):
        for batch in batches:
            for chunk, fingerprints in zip(batch["chunk"].to_pylist(), batch["fingerprint"], strict=True):
                _, _, owners, local = _owner_parts(fingerprints.values.to_numpy(), bits)
                starts = np.flatnonzero(np.diff(owners, prepend=-1))
                codes = [golomb_encode(part) for part in np.split(local, starts[1:])]
                yield pa.RecordBatch.from_pydict({
                    "owner": pa.array(owners[starts]), "chunk": pa.array([chunk] * len(starts)),
                    "code": pa.array(codes, pa.binary())})
    return send


def _answer(table: pa.Table) -> pa.Table:
    """One owner: for each chunk's fingerprints, a bitmap of those that another chunk holds too."""
    sent = [golomb_decode(code) for code in table["code"].to_pylist()]
    known, counts = np.unique(np.concatenate(sent), return_counts=True)
    shared = known[counts > 1]
    bitmaps = [np.packbits(np.isin(part, shared, assume_unique=True)).tobytes() for part in sent]
    return pa.table({"owner": table["owner"], "chunk": table["chunk"], "bitmap": pa.array(bitmaps, pa.binary())})


def _suspects(bits: int):
    def suspects(batches):
        for batch in batches:
            for ids, fingerprints, answers in zip(batch["doc_id"], batch["fingerprint"], batch["answers"],
                                                  strict=True):
                values = fingerprints.values.to_numpy()
                known, counts, owners, _ = _owner_parts(values, bits)
                repeated = counts > 1
                for answer in answers.as_py():
                    lo, hi = np.searchsorted(owners, [answer["owner"], answer["owner"] + 1])
                    repeated[lo:hi] |= np.unpackbits(np.frombuffer(answer["bitmap"], np.uint8), count=hi - lo) > 0
                hit = repeated[np.searchsorted(known, values.view(np.uint64))]
                yield pa.RecordBatch.from_pydict({"doc_id": ids.values.filter(pa.array(hit))})
    return suspects


def suspect_ids(fingerprints: DataFrame) -> DataFrame:
    """Ids of the (doc_id, fingerprint) rows whose fingerprint occurs more than once."""
    chunks = stored(fingerprints.mapInArrow(_chunks, "chunk string, doc_id array<long>, fingerprint array<long>"),
                    "fingerprint-chunks")
    rows = chunks.agg(F.sum(F.size("fingerprint"))).first()[0] or 0
    bits = (pieces(rows, OWNER_ROWS) - 1).bit_length()
    answers = (chunks.select("chunk", "fingerprint")
               .mapInArrow(_send(bits), "owner long, chunk string, code binary")
               .groupBy("owner").applyInArrow(_answer, "owner long, chunk string, bitmap binary")
               .groupBy("chunk").agg(F.collect_list(F.struct("owner", "bitmap")).alias("answers")))
    return chunks.join(answers, "chunk").mapInArrow(_suspects(bits), "doc_id long")


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z; the largest id stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256.  Null texts count
    as empty.  Rows that repeat an id count each and share one verdict.  A row without an id never
    stays while its group has a row with one, and is not counted in group_size.  Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), ascii_lower(whole_text(text)).alias("body"))
    marks = stored(rows.select("doc_id", F.xxhash64("body").alias("fingerprint"),
                               F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256")), "text-marks")
    suspects = suspect_ids(marks.where("doc_id IS NOT NULL").select("doc_id", "fingerprint"))
    groups = (rows.join(suspects.distinct().hint("shuffle_hash"), "doc_id", "left_semi")
              .groupBy("body").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return marks.join(groups, "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
