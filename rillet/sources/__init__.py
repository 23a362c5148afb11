"""Readers and writers at the edges of the jobs: input tables, topic, landing store, song table."""
