"""Scores, shards, mixes, tokens and vector search.  All texts and vectors are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import mixing, neighbours, pieces, quality, queries, sharding

ODD = ["", None, " ", "\n\n x", "ﬁ é 　a 🎉🎉", "a" * 3000, "Hello, world!!!! 12345 \t tab", "def f(x):\n        return x"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_and_decode(spark, model_file, data_root):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(ODD)], docs.schema))
    rows = pieces.encode_documents(docs, model_file).join(docs, "doc_id").collect()
    assert all(r.ids == library.encode(r.text or "") and r.restored and r.n_tokens == len(r.ids) for r in rows)


def test_unigram_pieces_take_the_lightest_path():
    weights = {"▁": 3.0, "a": 2.0, "b": 2.0, "ab": 3.0, "▁a": 2.5, "bab": 3.5}
    ids = {piece: 10 + i for i, piece in enumerate(weights)}
    machine = pieces.PieceTransducer(ids, weights, [], list(range(1000, 1256)), merges=False)

    def lightest(text):
        ways = [(0.0, [])] if not text else [
            (weights[text[:n]] + weight, [ids[text[:n]], *path])
            for n in range(1, len(text) + 1) if text[:n] in weights for weight, path in [lightest(text[n:])]]
        return min(ways)

    for text in ("ab", "abab", "babab", "bbabaab", "aabbabab"):
        assert machine.encode(text) == lightest("▁" + text)[1]
    assert machine.encode("aéb") == [ids["▁a"], 1000 + 0xC3, 1000 + 0xA9, ids["b"]]


def test_piece_borders_agree_with_merging_the_whole(model_file):
    machine = pieces.compile_model(model_file)
    some = [*sorted(machine.ids)[::700], "a", "aa", "aaa", "aaaa", "-", "--", "----"]
    some = [piece for piece in some if piece in machine.ids and machine.grown(piece)]
    for left in some:
        for right in some:
            parts = list(left + right)
            while True:
                found = [(machine.weights[parts[i] + parts[i + 1]], i) for i in range(len(parts) - 1)
                         if parts[i] + parts[i + 1] in machine.weights]
                if not found:
                    break
                at = min(found)[1]
                parts[at:at + 2] = ["".join(parts[at:at + 2])]
            assert machine.may_follow(left, right) == (parts == [left, right]), (left, right)


def test_quality_is_learned_for_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = queries.quality_scores(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([[g > b for g in good] for b in bad]) > 0.95
    assert np.mean([s >= 0.3 for s in good]) > 0.98


def test_quality_scores_odd_rows(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.score_documents(docs, quality.learn(docs, none)).collect()} == {0.5}
    some = spark.createDataFrame([(0, 0), (6, 1), (7, 1), (3, None)], "doc_id long, quality int")
    scores = quality.score_documents(docs, quality.learn(docs, some)).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(1).alias("shard"))
    rows = sharding.shard_documents(docs).toPandas()
    assert set(rows["shard"]) == set(range(24)) and set(rows["size"]) == {10}
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) == {24} and 600 < len(moved) < 1000
    for _, part in rows.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part))) and 700 < len(part) < 970


def test_shards_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (None, "a"), (1, None), (1, None)], "doc_id long, text string")
    assert sharding.shard_documents(docs).count() == 4
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("one two three").alias("text"),
        F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 4)).alias("source"),
        F.when(F.col("id") % 5 < 3, "en").otherwise("de").alias("lang"), F.lit(0).alias("tokens"))
    targets = {"source": spark.createDataFrame([("big", 1.0), *[(f"s{i}", 1.0) for i in range(4)]], "source string, wish double"),
               "lang": spark.createDataFrame([("en", 1.0), ("de", 1.0)], "lang string, wish double")}
    kept = mixing.mix(docs, targets).where("kept").toPandas()
    assert np.allclose(kept.groupby("source").size() / len(kept), 0.2, atol=0.02)
    assert np.allclose(kept.groupby("lang").size() / len(kept), 0.5, atol=0.02)


def test_a_rare_source_hardly_moves_the_size_of_the_mix(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("one two three").alias("text"),
        F.when(F.col("id") % 3 == 0, "small").otherwise("big").alias("source"), F.lit("en").alias("lang"))
    stray = spark.createDataFrame([(-1, "one two three", "rare", "en")], docs.schema)
    wishes = {"source": spark.createDataFrame([("big", 0.5), ("small", 0.4), ("rare", 0.1)], "source string, wish double")}
    for targets in (None, wishes):
        before = mixing.mix(docs, targets).where("kept").count()
        after = mixing.mix(docs.unionByName(stray), targets).where("kept")
        assert before > 20_000 and abs(after.count() - before) < 300
        assert after.where("source = 'rare'").count() == 1


def test_many_rare_sources_leave_the_budget(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("s"), F.col("id"))).otherwise("big").alias("source"))
    mixed = mixing.mix(docs)
    assert abs(mixed.where("kept").count() - 16_000) < 300
    assert mixed.where("source <> 'big' AND NOT kept").count() == 0


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, None), (1, "a", None, "en"), (1, "a", None, "en")],
                                 "doc_id long, text string, source string, lang string")
    assert mixing.mix(docs).count() == 3
    assert mixing.mix(docs.limit(0)).count() == 0


def test_nearest_neighbours_find_nine_in_ten(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(600, 24)) * random.uniform(0.5, 2, size=(600, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [None] * 24), (None, [1.0] * 24)]
    base = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(base, base.where("vec_id % 20 = 0"), k=10).toPandas()
    products = vectors @ vectors.T
    hits = 0
    for query, part in found.groupby("query_id"):
        order = [i for i in np.argsort(-products[query], kind="stable") if i != query][:10]
        hits += len(set(order) & set(part["vec_id"]))
        assert np.allclose(part.sort_values("rank")["score"], sorted(products[query][part["vec_id"]], reverse=True))
    assert found["query_id"].nunique() == 30 and hits >= 270


@pytest.mark.parametrize("few", [0, neighbours.FEW_ROWS])
def test_one_very_long_vector_hides_no_others(spark, monkeypatch, few):
    monkeypatch.setattr(neighbours, "FEW_ROWS", few)
    random = np.random.default_rng(6)
    vectors = np.repeat(random.normal(size=(30, 24)), 20, axis=0) + 0.3 * random.normal(size=(600, 24))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[7] *= 100
    base = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(base, base.where("vec_id % 20 = 0"), k=10, probes=4).toPandas()
    products = vectors @ vectors.T
    hits = sum(len({i for i in np.argsort(-products[query]) if i != query and products[query][i] >= least} & set(part["vec_id"]))
               for query, part in found.groupby("query_id")
               for least in [np.sort(np.delete(products[query], query))[-10]])
    assert len(found) == 300 and hits >= 270


def test_queries_get_all_candidates_if_there_are_few(spark, monkeypatch):
    vectors = np.random.default_rng(7).normal(size=(15, 64))
    base = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(base, base, k=20).count() == 15 * 14
    # All stored vectors lie on the far side of the query, so no axis is shared.
    monkeypatch.setattr(neighbours, "FEW_ROWS", 0)
    same = spark.range(60).selectExpr("id AS vec_id", "array(1D, 0D, 0D, 0D) AS embedding")
    away = spark.createDataFrame([(99, [-1.0, 0.0, 0.0, 0.0])], same.schema)
    found = neighbours.nearest_neighbours(same, away, k=5, probes=1).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [0, 1, 2, 3, 4]


def test_ties_go_to_smaller_ids(spark):
    base = spark.createDataFrame([(i, [1.0, 0.0]) for i in range(50)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(base, base.where("vec_id = 3"), k=5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [0, 1, 2, 4, 5]
    assert neighbours.nearest_neighbours(base.limit(0), base.limit(0)).count() == 0
