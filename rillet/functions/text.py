"""Rendering of collected lists and of the load summary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.keys import _col

LIST_SEPARATOR = ", "


def lists_as_json_text(lists, sep: str = LIST_SEPARATOR) -> Column:
    """``array<array<string>>`` to text: each inner list as compact JSON, joined by ``sep``.

    Two identical members ``[A, B]`` give ``["A","B"], ["A","B"]``; an empty
    collection gives ``''``.
    """
    return F.array_join(F.transform(_col(lists), lambda x: F.to_json(x)), sep)


def lists_as_flat_text(lists, sep: str = LIST_SEPARATOR) -> Column:
    """``array<array<string>>`` to text: every element of every list joined, null lists and elements skipped."""
    present = F.filter(_col(lists), lambda x: x.isNotNull())
    return F.coalesce(F.array_join(F.flatten(present), sep), F.lit(""))


def summary_text(loaded, updated) -> Column:
    """The load's summary sentence with both counts as decimal numbers."""
    return F.concat(F.lit("Procedure completed successfully. Loaded: "), _col(loaded).cast("string"),
                    F.lit(" records. Updated: "), _col(updated).cast("string"), F.lit(" records."))
