"""Incremental staging against whole loads.  All songs are made up for the tests."""

import datetime as dt
import json

import pytest
from builders import song

from rillet.operators import staging
from rillet.plans import staging_feed
from rillet.sources import tables
from rillet.sources.tables import LANDED_OBJECT_SCHEMA

NIGHT = dt.datetime(2024, 5, 1, 23)
DAY = dt.timedelta(days=1)
STAGED = staging.TYPED_COLUMNS


def stored(spark, rows):
    texts = [(path, body if isinstance(body, str) else json.dumps(body), at) for path, body, at in rows]
    return spark.createDataFrame([(path, text, len(text), at) for path, text, at in texts], LANDED_OBJECT_SCHEMA)


def changes(spark, root):
    return sorted((r.loaded_at, r.change, r.name, r.artists) for r in staging_feed.read_feed(spark, root).collect())


def latest(spark, root):
    rows, last = staging_feed.read_feed(spark, root).collect(), {}
    for r in sorted(rows, key=lambda r: r.loaded_at):
        last[tuple(r[c] for c in STAGED if c not in ("artists", "artist_ids"))] = tuple(r[c] for c in STAGED)
    return sorted(last.values(), key=repr)


def test_each_load_passes_on_new_and_changed_rows(spark, scratch):
    objects = stored(spark, [
        ("a", song("a"), NIGHT), ("b", song("a", artists=["B"]), NIGHT + dt.timedelta(seconds=1)), ("c", song("a"), NIGHT + DAY),
        ("d", song("a", artists=None), NIGHT + 2 * DAY), ("e", song("e", artists=None), NIGHT + 2 * DAY), ("f", "", NIGHT),
        ("g", song("g", None), NIGHT), ("h", song("e", artists=[]), NIGHT + 5 * DAY)])
    expected = [(NIGHT, "new", "N", '["A"]'), (NIGHT + DAY, "changed", "N", '["A"], ["A"], ["B"]'),
                (NIGHT + 2 * DAY, "new", "N", ""), (NIGHT + 5 * DAY, "changed", "N", "[]")]
    staging_feed.run_loads(spark, objects, f"{scratch}/once")
    assert changes(spark, f"{scratch}/once") == expected
    for night in (-1, 0, 1, 1, 3, 9):
        staging_feed.run_loads(spark, objects, f"{scratch}/daily", until=NIGHT + night * DAY)
    assert changes(spark, f"{scratch}/daily") == expected


def test_latest_rows_are_the_whole_staging_table(spark, sf001, scratch):
    objects = tables.read_landed_objects(spark, sf001)
    staging_feed.run_loads(spark, objects, scratch, until=dt.datetime(2024, 4, 15, 12))
    staging_feed.run_loads(spark, objects, scratch)
    assert latest(spark, scratch) == sorted((tuple(r) for r in staging.stage(objects).select(*STAGED).collect()), key=repr)


def test_a_failed_load_leaves_the_state(spark, scratch):
    good = stored(spark, [("a", song("a"), NIGHT)])
    staging_feed.run_loads(spark, good, scratch)
    bad = good.unionByName(stored(spark, [("b", song("b", popularity="many"), NIGHT + DAY)]))
    with pytest.raises(Exception):
        staging_feed.run_loads(spark, bad, scratch)
    staging_feed.run_loads(spark, good.unionByName(stored(spark, [("b", song("b"), NIGHT + DAY)])), scratch)
    assert [(at, change) for at, change, *_ in changes(spark, scratch)] == [(NIGHT, "new"), (NIGHT + DAY, "new")]
