"""As-of joins: each event with the latest state that held at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_at(events: DataFrame, states: DataFrame, key: str, at: str, since: str, value: str,
              period: str = "MONTH") -> DataFrame:
    """Add ``value`` to every event: that of its key's state with the latest ``since`` at or before ``at``.

    Of several states at one time the one with the largest value counts, null lowest.  Events without a key,
    a time or an earlier state get NULL.

    Time is cut into periods.  A key's states travel to its events as one short list per period, led by the
    state carried over from before, so neither a key with very many events nor one with very many states
    ends up in one task, and no event meets more states than its own period holds.
    """
    def begins(time: str) -> Column:
        return F.date_trunc(period, F.col(time))

    listed = (states.where(F.col(key).isNotNull() & F.col(since).isNotNull())
              .select(key, F.struct(F.col(since).alias("since"), F.col(value).alias("value")).alias("state"),
                      begins(since).alias("period"))
              .groupBy(key, "period").agg(F.collect_set("state").alias("own"), F.max("state").alias("newest")))
    asked = (events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, begins(at).alias("period")).distinct())
    before = Window.partitionBy(key).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    periods = (listed.join(asked.withColumn("asked", F.lit(True)), [key, "period"], "full")
               .withColumn("carried", F.last("newest", ignorenulls=True).over(before)).where("asked")
               .select(key, "period", "own", "carried"))
    current = F.array_max(F.filter("own", lambda state: state["since"] <= F.col(at)))
    return (events.withColumn("period", begins(at)).join(periods, [key, "period"], "left")
            .select(*events.columns, F.coalesce(current, F.col("carried"))["value"].alias(value)))
