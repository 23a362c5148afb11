"""Releases of one recording.  All titles and uris are made up for the tests."""

import datetime as dt
import random

from rillet.plans import recordings
from rillet.sources.tables import SONG_VERSION_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def groups(spark, scratch, rows):
    spark.createDataFrame(rows, SONG_VERSION_SCHEMA).write.parquet(f"{scratch}/song_versions.parquet")
    return {r.uri: (r.recording, r.releases) for r in recordings.group_same_recordings(spark, scratch).collect()}


def test_releases_are_linked_by_artist_title_and_length(spark, scratch):
    def row(uri, name, artists, duration):
        return (uri, T0, name, artists, duration, None)

    rows = [row("b", " The  Song - Live", ["x", None], 3999), row("a", "the song (remix)", ["y", "x"], 5999),
            row("c", "The Song", ["y"], 7999), row("d", "The Song", ["y"], 10_000), row("e", "The Song", ["z"], 5000),
            row("f", "The Sung", ["x"], 4000), row("g", "Wonderful day", ["x"], -1), row("h", "wonderfull day", ["x"], 1999),
            row("i", None, ["x"], 4000), row("j", " - x", ["x"], 4000), row("k", "(x)", ["x"], None), row("k", "The Song", None, 4000)]
    assert groups(spark, scratch, [*rows, rows[0]]) == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1), "f": ("f", 1), "g": ("g", 2), "h": ("g", 2),
        "i": ("i", 1), "j": ("j", 1), "k": ("k", 1)}


def test_similar_titles_share_a_key():
    random.seed(1)
    for _ in range(3000):
        title = "".join(random.choices("ab é🎉", k=random.randint(9, 60)))
        other = list(title)
        for _ in range(random.randint(1, 1 + len(title) // 9)):
            at = random.randrange(len(other))
            other[at:at + random.randint(0, 1)] = random.choices("abc", k=random.randint(0, 1))
        other = "".join(other)
        if distance(title, other) * 10 <= max(len(title), len(other)) and title != other:
            assert set(recordings.title_keys(title)) & set(recordings.title_keys(other)), (title, other)


def test_one_song_released_over_and_over_is_one_group(spark, scratch):
    random.seed(3)
    names = ["An endless summer night", "An endless sumer night", "an endless summer nights - Remastered"]
    rows = [(f"u{i:04}", T0, random.choice(names), [random.choice(["guest", "other"]), "main"], 180_000 + random.randrange(3000), 1)
            for i in range(1500)]
    assert set(groups(spark, scratch, rows).values()) == {("u0000", 1500)}
