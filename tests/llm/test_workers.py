"""Corpus jobs on workers that can't import this package."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Only the driver's process learns where the package is, after its workers' path is settled.
SCRIPT = """
import sys
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
sys.path.insert(0, sys.argv[1])
from rillet.llm import manifest, pieces, quality, whitening
docs = spark.createDataFrame([(i, "some text " * i, "s", "en", 1) for i in range(6)],
                             "doc_id long, text string, source string, lang string, n_chars long")
labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
assert quality.score_documents(docs, quality.learn(docs, labels)).count() == 6
assert pieces.encode_documents(docs, sys.argv[2]).where("restored").count() == 6
assert manifest.prove_documents(docs).where("verified").count() == 6
assert whitening.whiten(docs.selectExpr("doc_id AS vec_id", "array(double(doc_id), 1D) AS embedding")).count() == 6
"""


def test_jobs_run_without_the_package_on_the_workers(tmp_path):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    away = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, ROOT, model], cwd=tmp_path, env=away, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
