"""DataFrame-to-DataFrame operators composed by the jobs in ``rillet.plans``."""
