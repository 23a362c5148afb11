"""rillet: incremental ingestion of paged playlist feeds and song message streams on Spark.

The library turns logged API pages, a message topic of song batches and a
landing store of JSON objects into a typed, merged song table.  Every operator
is a function from DataFrame to DataFrame (or Column to Column) so that Catalyst
plans whole jobs; I/O stays in ``rillet.sources`` and the jobs in ``rillet.plans``
and ``rillet.streaming`` compose the operators.
"""

__version__ = "0.1.0"
