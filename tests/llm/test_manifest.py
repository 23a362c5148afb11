"""The dataset manifest against a plain build of the same tree.  All documents are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rillet.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, root string"


def join_digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return join_digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root, and for every node its siblings before and after it, level by level."""
    places, ways = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for way, at in zip(ways, places, strict=True):
            way.append((nodes[at // 3 * 3:at], nodes[at + 1:at // 3 * 3 + 3]))
        places = [at // 3 for at in places]
        nodes = [join_digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def plain_proofs(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0], plain_leaf(*r[:5])))
        trees[source] = (own, *plain_tree([plain_leaf(*r[:5]) for r in own]))
    root, tops = plain_tree([trees[source][1] for source in sources])
    out = []
    for source, top in zip(sources, tops, strict=True):
        own, subroot, ways = trees[source]
        for row, way in zip(own, ways, strict=True):
            found = plain_leaf(*row[:4], row[5])
            for before, after in way + top:
                found = join_digest(*before, found, *after)
            siblings = [digest for before, after in way + top for digest in before + after]
            out.append((row[0], plain_leaf(*row[:5]), subroot, root, join_digest(*siblings), found, found == root))
    return out


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "SPAN", levels)
    monkeypatch.setattr(manifest, "RECORD", 3 ** levels)
    rows = [(i, ["big", "big", "é", None, f"s{i}"][i % 5], None if i % 7 == 0 else "en", i, f"a\n{i}ü", f"a\n{i}ü", "x")
            for i in range(60)]
    rows[3] = (*rows[3][:5], "a3ü", "x")
    rows[4] = (*rows[4][:4], None, None, "x")
    rows[5] = (*rows[5][:4], None, "", "x")
    rows += [(None, "big", None, None, None, None, None), (None, "big", None, None, "b", "c", None)]
    found = manifest.prove_documents(spark.createDataFrame(rows, SCHEMA), received="received")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_proofs(rows), key=str)
    assert found.where("NOT verified").count() == 3


def test_one_document_is_its_own_root(spark):
    row = spark.createDataFrame([(1, "a", None, 2, "b", "b", "")], SCHEMA)
    found = manifest.prove_documents(row, received="received").first()
    assert found.leaf == found.subroot == found.root == found.folded_root == plain_leaf(1, "a", None, 2, "b")
    assert found.proof_sha256 == join_digest("") and found.verified
    assert manifest.prove_documents(row.limit(0)).count() == 0


def test_repeated_rows_are_all_proven(spark):
    rows = spark.range(20).select(F.lit(1).cast("long").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"),
                                  F.lit(1).alias("n_chars"), F.lit("t").alias("text"))
    found = manifest.prove_documents(rows).collect()
    assert len(found) == 20 and all(r.verified for r in found)
