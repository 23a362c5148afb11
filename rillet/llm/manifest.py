"""A Merkle manifest of a dataset, and proofs that single documents belong to it.

Every document's fields hash to a leaf.  The leaves of one source, by id, form a tree in which every run of
three nodes hashes to their parent; the sources' roots form one more tree above.  The manifest is stored as
records that lead from a digest to the digests SPAN levels below it, so a tree over billions of documents is
a few records deep, and no task ever holds more than one record's nodes.

A proof starts at the root and descends record by record, following the base-three digits of the document's
place and collecting the children it does not take.  All documents below one record share the way down to
it, so that way is found once for all of them.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rillet.llm.frames import stored

RUN, SPAN = 3, 6
RECORD = RUN ** SPAN
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
STEPS = "array<struct<before string, after string>>"
PROOF = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over every value's byte count, a colon and the value; nulls are a dash."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def climb(digests: list[str], nodes: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Fold one record's digests up to SPAN levels, or to the root of a tree with `nodes` nodes at their level.

    Returns the digest reached and, level by level, what stands before and after each node in its run.
    """
    sides = []
    while nodes > 1 and len(sides) < SPAN:
        runs = [digests[i:i + RUN] for i in range(0, len(digests), RUN)]
        sides.append([("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))])
        digests = [_digest("".join(run)) for run in runs]
        nodes = -(-nodes // RUN)
    return digests[0], sides


def fold(digest: str, steps: list[tuple[str, str]]) -> str:
    """The root that a digest leads to, given its siblings on the way up."""
    for before, after in steps:
        digest = _digest(before + digest + after)
    return digest


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add `place` (from 0, within `tree`) and `nodes` (rows of the tree) by one distributed sort."""
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = stored(ranged.withColumn("row", F.monotonically_increasing_id()), "manifest-leaves")
    part = F.shiftright("row", 33).alias("part")
    parts = numbered.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                          F.sum("rows").over(Window.partitionBy("tree")).alias("nodes"))
    return (numbered.withColumn("part", part).join(starts, ["tree", "part"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def _records(nodes: DataFrame, name: str) -> DataFrame:
    """Records over (tree, place, nodes, digest, ...) rows: one for every RECORD neighbours of a tree."""
    def add_digest(batches):
        for batch in batches:
            tops = [climb([child["digest"] for child in children.as_py()], count.as_py())[0]
                    for children, count in zip(batch["children"], batch["nodes"], strict=True)]
            yield batch.append_column("digest", pa.array(tops, pa.string()))

    others = [c for c in nodes.columns if c not in ("tree", "nodes")]
    grouped = (nodes.groupBy("tree", "nodes", F.floor(F.col("place") / RECORD).alias("place"))
               .agg(F.array_sort(F.collect_list(F.struct("place", *(c for c in others if c != "place")))).alias("children")))
    schema = StructType([*grouped.schema, StructField("digest", StringType())])
    return stored(grouped.mapInArrow(add_digest, schema), name)


def _levels(nodes: DataFrame, name: str) -> list[DataFrame]:
    """Records of whole trees, from the leaves' level up to the one where every tree has one record."""
    levels = [_records(nodes, name)]
    while levels[-1].where(F.col("nodes") > RECORD).limit(1).count():
        above = levels[-1].select("tree", "place", F.ceil(F.col("nodes") / RECORD).alias("nodes"), "digest")
        levels.append(_records(above, name))
    return levels


def _descend(requests: DataFrame, records: DataFrame) -> DataFrame:
    """From requested records to their children, each with its siblings from itself up to the root.

    `requests` holds tree, place, digest, subroot and steps; returns tree, place, digest, subroot, steps.
    """
    def down(batches):
        for batch in batches:
            for row in batch.to_pylist():
                children, above = row["children"], [(s["before"], s["after"]) for s in row["steps"]]
                _, sides = climb([child["digest"] for child in children], row["nodes"])
                steps = [[level[i // RUN ** depth] for depth, level in enumerate(sides)] + above
                         for i in range(len(children))]
                yield pa.RecordBatch.from_pydict({
                    "tree": pa.array([row["tree"]] * len(children), pa.string()),
                    "place": pa.array([child["place"] for child in children], pa.int64()),
                    "digest": [child["digest"] for child in children],
                    "subroot": pa.array([row["subroot"]] * len(children), pa.string()),
                    "steps": pa.array([[{"before": b, "after": a} for b, a in way] for way in steps],
                                      pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))})

    return (requests.join(records, ["tree", "place", "digest"])
            .mapInArrow(down, f"tree string, place long, digest string, subroot string, steps {STEPS}"))


def prove_documents(docs: DataFrame, received: str = "text", fields: list[str] | None = None) -> DataFrame:
    """Build the manifest of all documents and check every document's received text against it.

    `received` names the column with the text as it arrived; `fields` those that make up a leaf, id, source
    and text first, second and last.  Returns one row per input row: the id, leaf, subroot (of its source),
    root, proof_sha256 (over all siblings from the leaf up to the root), folded_root (what the received
    document and these siblings lead to) and verified (whether that is the root).

    Any field may be null.  Null sources form a source of their own, null ids come first, and rows repeating
    an id are ordered by their leaves.  An empty table gives no rows.
    """
    fields = fields or FIELDS
    doc_id, source, text = fields[0], fields[1], fields[-1]
    original, arrived = [F.col(c) for c in fields], [F.col(c) for c in (*fields[:-1], received)]
    leaf = leaf_digest(*original)
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("tree"),
        F.col(doc_id).alias("doc_id"), leaf.alias("digest"),
        F.when(~F.col(text).eqNullSafe(F.col(received)), leaf_digest(*arrived)).alias("other"))
    id_type = leaves.schema["doc_id"].dataType.simpleString()
    sources = _levels(_placed(leaves, ["doc_id", "digest"]), "manifest-source")
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    tops = _levels(_placed(subroots, ["source"]), "manifest-top")

    no_steps = F.array().cast(STEPS)
    ways = tops[-1].select("tree", "place", "digest", F.lit("").alias("subroot"), no_steps.alias("steps"))
    top = tops[-1].select("digest").first()
    root = top["digest"] if top else None
    for records in reversed(tops[1:]):
        ways = _descend(ways, records)
    names = tops[0].select(F.explode("children").alias("child")).select("child.place", F.col("child.source").alias("name"))
    ways = (_descend(ways, tops[0]).join(names, "place")
            .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "digest",
                    F.col("digest").alias("subroot"), "steps"))
    for records in reversed(sources[1:]):
        ways = _descend(ways, records)

    def prove(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                children, above = row["children"], [(s["before"], s["after"]) for s in row["steps"]]
                _, sides = climb([child["digest"] for child in children], row["nodes"])
                rest = "".join(before + after for before, after in above)
                proofs, roots = [], []
                for at, child in enumerate(children):
                    own = [level[at // RUN ** depth] for depth, level in enumerate(sides)]
                    proofs.append(_digest("".join(before + after for before, after in own) + rest))
                    roots.append(fold(child["other"] or child["digest"], own + above))
                yield pa.RecordBatch.from_arrays([
                    batch["children"].slice(i, 1).flatten().field("doc_id"), pa.array([child["digest"] for child in children]),
                    *(pa.array([value] * len(children)) for value in (row["subroot"], root)), pa.array(proofs), pa.array(roots),
                    pa.array([found == root for found in roots])],
                    ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return (sources[0].join(ways, ["tree", "place", "digest"])
            .mapInArrow(prove, f"doc_id {id_type}, {PROOF}"))
