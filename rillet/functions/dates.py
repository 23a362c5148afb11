"""Release dates arrive as ``yyyy-MM-dd``, ``yyyy-MM`` or ``yyyy`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.keys import _col


def padded_release_date(text) -> Column:
    """Pad a month-only value with ``-01`` and a year-only value with ``-01-01``."""
    t = _col(text)
    return (F.when(F.length(t) == 7, F.concat(t, F.lit("-01")))
            .when(F.length(t) == 4, F.concat(t, F.lit("-01-01")))
            .otherwise(t))


def normalize_release_date(text, year_only: str = "pad") -> Column:
    """Release date text to DATE, strictly as ``yyyy-MM-dd`` after padding.

    ``year_only`` chooses what a bare year becomes: ``"pad"`` (1 January),
    ``"null"`` or ``"error"``.  NULL stays NULL; any other text and impossible
    dates such as ``2021-02-30`` fail the job whatever the ANSI setting.
    """
    t = _col(text)
    if year_only == "pad":
        padded = padded_release_date(t)
    elif year_only in ("null", "error"):
        padded = F.when(F.length(t) == 7, F.concat(t, F.lit("-01"))).otherwise(t)
        if year_only == "null":
            padded = F.when(F.length(t) == 4, F.lit(None).cast("string")).otherwise(padded)
    else:
        raise ValueError("year_only must be 'pad', 'null' or 'error'")
    parsed = F.try_to_date(padded, "yyyy-MM-dd")
    bad = padded.isNotNull() & (parsed.isNull() | (F.length(padded) != 10))
    return F.when(bad, F.raise_error(F.concat(F.lit("invalid release date: "), t)).cast("date")).otherwise(parsed)


def release_date_precision(text, null_label=None) -> Column:
    """'day', 'month' or 'year' by text length, ``null_label`` for NULL, else 'other'."""
    t = _col(text)
    return (F.when(t.isNull(), F.lit(null_label).cast("string"))
            .when(F.length(t) == 10, F.lit("day"))
            .when(F.length(t) == 7, F.lit("month"))
            .when(F.length(t) == 4, F.lit("year"))
            .otherwise(F.lit("other")))
