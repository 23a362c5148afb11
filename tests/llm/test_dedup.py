"""Deduplication against brute force on small tables.  All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.llm import exact_dedup, lines, near_dedup, passages, spans, strings

SCHEMA = "doc_id long, text string, kept string, start int, word string"


def documents(spark, texts):
    """A table with columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)


def prose(seed, words, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    a, b, c = prose(1, 300), prose(2, 200), prose(3, 120)
    changed = a.split()
    changed[50] = changed[200] = "other"
    return [a, a.upper(), " ".join(changed), b, b + " " + c[:600], c, None, "", "one", "One", "two words",
            "ab " * 400, "é" * 500, prose(4, 60) + "\n" + b[100:900], "\n\n", a, prose(5, 5000)]


def test_exact_groups(spark, texts):
    rows = {r.doc_id: r for r in exact_dedup.exact_groups(documents(spark, texts)).collect()}
    upper = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
    bodies = [(t or "").encode().translate(upper) for t in texts]
    for i, body in enumerate(bodies):
        group = [j for j, other in enumerate(bodies) if other == body]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(group), len(group), i == max(group))
        assert rows[i].text_sha256 == hashlib.sha256(body).hexdigest()


@settings(max_examples=60, deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1), min_size=1, max_size=200))
def test_golomb_code_round_trip(values):
    values = np.array(sorted(values), np.uint64)
    assert np.array_equal(exact_dedup.golomb_decode(exact_dedup.golomb_encode(values)), values)


def test_near_duplicates(spark, texts):
    rows = near_dedup.near_duplicates(documents(spark, texts), shingle_words=3, percent=85).collect()
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [
        (i, len(s), component[i], component[i] == i) for i, s in enumerate(sets)]


def test_large_family_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BAG_ROWS", 7)
    base = prose(9, 200).split()
    family = [" ".join([*base[:i], f"new{i}", *base[i + 1:]]) for i in range(40)]
    rows = near_dedup.near_duplicates(documents(spark, [*family, prose(10, 200)])).collect()
    assert {r.doc_id: r.component_id for r in rows} == {**dict.fromkeys(range(40), 0), 40: 40}


def without_passages(texts, window):
    seen, out = set(), []
    for text in texts:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        out.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.mark.parametrize("piece", [64, spans.PIECE])
def test_repeated_passages(spark, texts, monkeypatch, piece):
    monkeypatch.setattr(spans, "PIECE", piece)
    monkeypatch.setattr(passages, "SLICE_BYTES", 1500)
    monkeypatch.setattr(passages, "TASK_WINDOWS", 200)
    rows = passages.drop_repeated_passages(documents(spark, texts).repartition(3)).collect()
    assert [(r.n_words, r.n_removed, bytes(r.kept)) for r in sorted(rows)] == without_passages(texts, 20)


def test_anchors_are_the_same_in_pieces(monkeypatch):
    values = np.random.default_rng(1).integers(0, 1 << 63, 5000, np.uint64)
    values[1000:1400] = values[7]
    whole = {width: spans.winnowed(values, width) for width in (1, 7, 300)}
    monkeypatch.setattr(spans, "PIECE", 128)
    assert all((spans.winnowed(values, width) == chosen).all() for width, chosen in whole.items())


def test_a_repeated_row_does_not_remove_itself(spark):
    docs = documents(spark, [prose(1, 50)])
    rows = passages.drop_repeated_passages(docs.unionByName(docs)).collect()
    assert [r.n_removed for r in rows] == [0, 0]


@pytest.mark.parametrize("piece", [100, spans.PIECE])
def test_repeated_strings(spark, texts, monkeypatch, piece):
    monkeypatch.setattr(spans, "PIECE", piece)
    monkeypatch.setattr(strings, "BAG_ROWS", 20)
    rows = strings.drop_repeated_strings(documents(spark, texts).repartition(3), length=120).collect()
    bodies = [(t or "").encode() for t in texts]
    counts = {}
    for body in bodies:
        for i in range(len(body) - 119):
            counts[body[i:i + 120]] = counts.get(body[i:i + 120], 0) + 1
    for r, body in zip(sorted(rows), bodies, strict=True):
        gone = bytearray(len(body))
        for i in range(len(body) - 119):
            if counts[body[i:i + 120]] > 1:
                gone[i:i + 120] = b"\1" * 120
        cuts = sum(g and not before for g, before in zip(gone, b"\0" + gone, strict=False))
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(body), sum(gone), cuts)
        assert bytes(r.kept) == bytes(b for b, g in zip(body, gone, strict=True) if not g)


def test_repeated_lines(spark):
    base = prose(1, 30).split()
    close, far = " ".join([*base[:29], "new"]), " ".join([*base[:20], *prose(2, 10, 9999).split()])
    texts = ["\n".join([" ".join(base), "short line", far]), None, "\n".join([close, "line short", "", "other"]),
             "\n".join([" ".join(base), "", far, "new line"])]
    found = lines.repeated_lines(documents(spark, texts))
    assert {r.doc_id: r.removed for r in found.collect()} == {0: [], 1: [], 2: [0, 1], 3: [0, 2]}
    kept = {r.doc_id: r.text for r in lines.without_lines(documents(spark, texts), found).collect()}
    assert kept == {0: texts[0], 1: "", 2: "\nother", 3: "\nnew line"}


@pytest.mark.parametrize("find", [exact_dedup.exact_groups, near_dedup.near_duplicates, lines.repeated_lines,
                                  passages.drop_repeated_passages, strings.drop_repeated_strings])
def test_empty_tables_and_rows_without_values(spark, find):
    assert find(documents(spark, [])).collect() == []
    nothing = spark.createDataFrame([(None, None), (None, "some text"), (1, None)], "doc_id long, text string")
    assert find(nothing).count() == 3
    if find in (exact_dedup.exact_groups, near_dedup.near_duplicates):
        assert find(nothing).where(F.col("kept")).count() == 3


@pytest.mark.parametrize(("first_id", "sent"), [(-3, 0), (1 << 40, lines.SENT_LINES)])
def test_repeated_lines_equal_a_plain_search(spark, monkeypatch, first_id, sent):
    monkeypatch.setattr(lines, "SENT_LINES", sent)
    random = np.random.default_rng(8)
    pool = [" ".join(random.choice(list("abcdefghijklmnop"), size)) for size in random.integers(1, 14, 40)]
    texts = []
    for _ in range(60):
        chosen = [pool[i].split() for i in random.integers(0, len(pool), 5)]
        for words in chosen:
            if random.random() < 0.4:
                words[random.integers(len(words))] = "new"
        texts.append("\n".join(["\t".join(words) if len(words) % 2 else "  ".join(words) for words in chosen] + [" \f", ""]))
    ids = [first_id + i * (1 if i % 2 else 1 << 33) for i in range(len(texts))]
    rows = [*zip(ids, texts, strict=True), (None, pool[0]), (7, None)]
    found = {r.doc_id: (r.n_lines, r.removed) for r in lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen = []
    for doc_id, text in sorted((row for row in rows if row[0] is not None), key=lambda row: row[0]):
        removed = []
        for number, line in enumerate((text or "").split("\n")):
            words = set(line.split())
            if words and any(100 * len(words & other) >= 90 * len(words | other) for other in seen):
                removed.append(number)
            seen.append(words)
        assert found[doc_id] == ((text or "").count("\n") + 1, removed)
    assert found[None] == (1, []) and len(found) == len(rows)
