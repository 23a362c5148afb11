"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to the shared work folder and read it back, which cuts its lineage.

    A lost executor then costs a reread instead of the whole history.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(text: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, LOWER)


def pieces(total: int, each: int) -> int:
    """How many groups of about `each` hold `total`; at least one."""
    return max(1, -(-total // each))


def send(df: DataFrame, value: object) -> Broadcast:
    """Broadcast an object together with its class, which workers may not be able to import; see `received`."""
    return df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))


def received(sent: Broadcast):
    """The object behind `send`; a worker opens it once and keeps it for its later tasks."""
    if not hasattr(sent, "opened"):
        sent.opened = cloudpickle.loads(sent.value)
    return sent.opened
