"""Sources and sinks: paged fetching, object-per-key landing, saved replies."""

import os

import pytest
from pyspark.sql import functions as F
from rillet.sources import landing, objects, pages


def fake_api(chains):
    """A made-up paged API: ``chains[playlist]`` is a list of (status, track ids) per page."""
    calls = []

    def fetch(url):
        calls.append(url)
        pid, offset = url.split("/playlists/")[1].split("/tracks?offset=")
        offset = int(offset.split("&")[0])
        chain = chains[pid]
        page_no = offset // 100
        status, ids = chain[page_no]
        if status != 200:
            return status, None
        nxt = None if page_no + 1 >= len(chain) else url.replace(f"offset={offset}", f"offset={offset + 100}")
        items = [{"added_at": "2024-01-01T00:00:00Z", "track": None if t is None else
                  {"id": t, "name": f"Song {t}", "uri": f"music:track:{t}", "artists": [{"id": "a", "name": "A"}]}}
                 for t in ids]
        return 200, {"next": nxt, "total": 3, "items": items}

    return fetch, calls


def test_next_cycle_is_not_followed_forever(spark):
    def fetch(url):
        return 200, {"next": url, "items": []}
    seeds = spark.createDataFrame([("p",)], "playlist_id string")
    assert pages.fetch_pages(seeds, fetch).count() == 1


def test_playlists_of_one_split_are_fetched_by_many_tasks(spark):
    def fetch(url):
        return (404, None) if "/p7/" in url else (200, {"next": None, "items": [], "total": 0})
    seeds = spark.range(0, 40, 1, 1).select(F.concat(F.lit("p"), "id").alias("playlist_id"))
    got = pages.fetch_pages(seeds, fetch).select("playlist_id", "status", F.spark_partition_id().alias("task")).collect()
    assert len(got) == 40 and [r.playlist_id for r in got if r.status == 404] == ["p7"]
    assert len({r.task for r in got}) > 4


def test_saved_replies_read_back_with_the_page_schema(spark, scratch):
    fetch, _ = fake_api({"p": [(200, ["a", "b"])]})
    rows = list(pages.walk_playlist("p", "https://api.music.example/v1/playlists/p/tracks?offset=0&limit=100", fetch))
    folder = scratch.replace("file:", "") + "/replies"
    os.makedirs(folder)
    with open(f"{folder}/replies.json", "w") as fh:
        fh.write("\n".join(pages.reply_json(r) for r in rows))
    back = pages.read_saved_replies(spark, folder).select("playlist_id", "status", F.col("items.track.id").alias("ids"))
    assert [tuple(r) for r in back.collect()] == [("p", 200, ["a", "b"])]


def test_object_per_key_layout_stays_under_its_root(spark, scratch):
    root = scratch.replace("file:", "") + "/objects"
    # Made-up keys that would escape the folder or hide the file if written literally.
    recs = spark.createDataFrame([("_a", '{"id": "1", "extra": {"x": 1}}'), ("../b", '{"id": "2"}'),
                                  ("plain", '{"id": "3"}')], "key string, record string")
    objects.write_objects(recs, root)
    objects.write_objects(recs.where("key = 'plain'").withColumn("record", F.lit('{"id": "changed"}')), root)
    names = sorted(os.listdir(root))
    assert len(names) == 3 and all(not n.startswith((".", "_")) and "/" not in n for n in names)
    keys = sorted(r.key for r in landing.list_object_keys(spark, root).collect())
    assert len(keys) == 3
    scanned = landing.scan_object_records(spark, root)
    values = {r.id: r.extra for r in scanned.select(F.variant_get("record", "$.id", "string").alias("id"),
                                                    F.to_json(F.variant_get("record", "$.extra", "variant")).alias("extra")).collect()}
    assert values == {"1": '{"x":1}', "2": None, "3": None}


def test_a_failed_write_leaves_no_objects(spark, scratch):
    root = scratch.replace("file:", "") + "/objects"
    good = spark.range(20).selectExpr("concat('k', id) AS key", "'{}' AS record")
    bad = good.unionByName(spark.createDataFrame([("broken", None)], "key string, record string"))
    with pytest.raises(Exception):
        objects.write_objects(bad, root)
    assert os.listdir(root) == []
    objects.write_objects(good.unionByName(good).repartition(3), "file:" + root)
    assert sorted(os.listdir(root)) == sorted(f"k{i}.json" for i in range(20))
    objects.write_objects(good.limit(0), root)


def test_missing_store_lists_nothing(spark, scratch):
    assert landing.list_object_keys(spark, scratch + "/absent").count() == 0
    assert landing.read_store_table(spark, scratch + "/absent").count() == 0
