"""Near-duplicate detection: MinHash signatures met by a multi-index Hamming join.

A document's signature holds one 16-bit symbol per hash function: the least hash over its word
shingles.  The signature is cut into chunks of six symbols.  By the pigeonhole principle two
signatures that differ in fewer than twice as many symbols as there are chunks have a chunk with at
most one differing symbol, so every chunk is indexed under each way to leave one symbol out.  The
number of chunks follows from the similarity, so that a pair exactly at the threshold is missed with
a chance below `MISS`.

Documents that meet anywhere form a family.  Links are decided on full shingle sets, inside bags of
bounded size; a family larger than a bag is compared block against block.  Only links of a spanning
forest leave a bag, never all pairs of a group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.frames import pieces, stored
from rillet.llm.words import mixed, shingle_set
from rillet.operators.components import connected_components

CHUNK = 6
MISS = 1e-5
BAG_ROWS = 2000
SLICE = 1 << 15


def chunk_count(similarity: float) -> int:
    """Chunks needed so that a pair at the threshold shares none with a chance below MISS."""
    met = similarity ** CHUNK + CHUNK * (1 - similarity) * similarity ** (CHUNK - 1)
    return max(2, math.ceil(math.log(MISS) / math.log(1 - met))) if met < 1 else 2


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One 16-bit symbol per factor: bits of the least product with any shingle."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), SLICE):
        np.minimum(least, (factors[:, None] * shingles[None, start:start + SLICE]).min(axis=1), out=least)
    return mixed(least) & np.uint64(0xFFFF)


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """Every chunk's keys, each with one symbol left out."""
    chunks = symbols.reshape(-1, CHUNK)
    keys = np.zeros((len(chunks), CHUNK), np.uint64)
    for out in range(CHUNK):
        key = np.arange(len(chunks), dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(out + 1)
        for i in range(CHUNK):
            if i != out:
                key = mixed(key * np.uint64(0x10001) + chunks[:, i])
        keys[:, out] = key
    return keys.ravel()


def _sign(size: int, chunks: int):
    def sign(batches):
        factors = mixed(np.arange(1, chunks * CHUNK + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            counts, prints, keys = [], [], []
            for text in batch["body"]:
                shingles = shingle_set(text.as_py(), size)
                counts.append(len(shingles))
                prints.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                keys.append(chunk_keys(signature(shingles, factors)).view(np.int64) if len(shingles) else [])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(counts, pa.int64()),
                "print": pa.array(prints, pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64()))})
    return sign


def spanning_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the index of the first set it is connected with.

    Two sets are linked when 100 * intersection >= percent * union.  The search walks from linked set
    to linked set over an inverted index, so sets without a common element are never compared.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(ids, kind="stable")]
    frequency = np.bincount(ids)
    first = np.cumsum(frequency) - frequency
    roots = np.full(len(sets), -1)
    for seed in range(len(sets)):
        if roots[seed] >= 0:
            continue
        roots[seed], waiting = seed, [seed]
        while waiting:
            at = waiting.pop()
            own = ids[ends[at] - sizes[at]:ends[at]]
            own = own[frequency[own] > 1]
            lengths = frequency[own]
            total = int(lengths.sum())
            if not total:
                continue
            where = np.repeat(first[own] - (np.cumsum(lengths) - lengths), lengths) + np.arange(total)
            common = np.bincount(holders[where], minlength=len(sets))
            near = np.flatnonzero((100 * common >= percent * (sizes[at] + sizes - common)) & (roots < 0))
            roots[near] = seed
            waiting.extend(near.tolist())
    return roots


def _link(size: int, percent: int):
    def link(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        bodies = table["body"]
        roots = spanning_roots([shingle_set(bodies[int(i)].as_py(), size) for i in order], percent)
        return pa.table({"a": ids[order], "b": ids[order][roots]})
    return link


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` on word shingles.

    Returns one row per input row: doc_id, n_shingles, component_id, kept.  A component is everything
    reachable over links; its smallest id stays.  Texts without words have no shingles, link with
    nothing and stay.  Rows without an id stay too, alone.  Rows that repeat an id share one verdict.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("body"))
    signed = stored(rows.mapInArrow(_sign(shingle_words, chunk_count(percent / 100)),
                                    "doc_id long, n_shingles long, print binary, keys array<long>"), "signatures")
    # Equal sets are one class; only its smallest document goes on.
    usable = signed.where("doc_id IS NOT NULL AND print IS NOT NULL")
    classes = usable.groupBy("print").agg(F.min("doc_id").alias("head"))
    heads = classes.select(F.col("head").alias("doc_id"))
    keys = usable.join(heads, "doc_id", "left_semi").select("doc_id", F.explode("keys").alias("key"))
    meeting = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a < z")
    met = keys.join(meeting, "key").select("a", F.col("doc_id").alias("b"))
    families = connected_components(met)
    links = _confirmed(rows, families, shingle_words, percent)
    groups = connected_components(links)
    members = signed.select("doc_id", "n_shingles", "print").join(classes, "print", "left")
    component = F.coalesce("component", "head", "doc_id")
    return members.join(groups.withColumnRenamed("node", "head"), "head", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _confirmed(rows: DataFrame, families: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between family members whose full sets are similar enough."""
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BAG_ROWS).cast("int").alias("blocks"))
    members = stored(families.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"), "blocks"), "families")
    bags = pieces(members.count(), BAG_ROWS)
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    alone = F.concat(F.lit("-"), F.pmod(F.xxhash64("family"), F.lit(bags)))
    pair = F.concat_ws("-", "family", F.least("block", "other"), F.greatest("block", "other"))
    seats = (members.withColumn("block", block).withColumn("other", other)
             .select("doc_id", F.when(F.col("blocks") == 1, alone).otherwise(pair).alias("bag")))
    return (rows.join(seats.hint("shuffle_hash"), "doc_id").dropDuplicates(["doc_id", "bag"])
            .groupBy("bag").applyInArrow(_link(shingle_words, percent), "a long, b long").where("a <> b"))
