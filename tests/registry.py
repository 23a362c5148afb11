"""Query name to job, for the tests (the same jobs users call)."""

from rillet.plans import catalogue, charts, land, load, produce, recordings, staging_feed, sketches, staging_feed
from rillet.streaming import activity
from rillet.streaming import pages as stream_pages
from rillet.streaming import queries as stream_queries

MODULES = [produce, land, load, catalogue, charts, recordings, staging_feed, sketches, stream_queries, stream_pages, activity]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
