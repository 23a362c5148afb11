"""Properties: results do not depend on input partitioning; unbatching inverts batching."""

import json

from builders import messages_df
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rillet.operators import records as R
from rillet.operators import staging as S
from rillet.sources import tables


def rows_of(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_first_arrivals_ignore_partitioning(spark, odd):
    msgs = tables.read_messages(spark, odd)
    known = R.landed_keys(tables.read_landed_objects(spark, odd))
    results = [rows_of(R.first_arrivals(R.with_keys(R.unbatch(msgs.repartition(n))), known)) for n in (1, 7)]
    assert results[0] == results[1]


def test_staging_ignores_partitioning(spark, odd):
    objects = tables.read_landed_objects(spark, odd)
    assert rows_of(S.stage(objects.repartition(1))) == rows_of(S.stage(objects.repartition(5, "path")))


ids = st.text(alphabet="abcXYZ09é ", min_size=1, max_size=5)


def test_decoding_keeps_escaped_and_raw_text_equal(spark):
    # Made-up records: the same name written with a JSON escape and as raw UTF-8.
    raw = '[{"uri": "c:track:é", "name": "été"}]'
    escaped = json.dumps([{"uri": "c:track:é", "name": "été"}])
    msgs = messages_df(spark, [(0, 0, raw), (0, 1, escaped)])
    got = R.with_keys(R.unbatch(msgs)).select("key", F.variant_get("record", "$.name", "string").alias("n")).collect()
    assert {(r.key, r.n) for r in got} == {("é", "été")}


song_row = st.tuples(st.sampled_from(["A", "B", ""]), st.integers(0, 3) | st.none(), st.sampled_from(["x", "y"]) | st.none())
