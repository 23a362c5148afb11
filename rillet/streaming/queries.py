"""Streaming queries over the input tables, each run to completion and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import records as R
from rillet.session import scratch_path
from rillet.sources import tables

SONG_GROUP = "songs-lander"
SONG_TOPIC = "songs-feed"
