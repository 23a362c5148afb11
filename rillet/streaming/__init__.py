"""Structured Streaming jobs: landing the topic, draining a backlog, first-seen keys, page ingest.

Every job reads a file-backed topic (or Kafka) with ``readStream``, runs with
``trigger(availableNow=True)`` so that it stops once the backlog is drained,
and keeps its progress in a checkpoint folder.  Sinks written from
``foreachBatch`` are idempotent per batch id: batch ``N`` overwrites its own
``batch_id=N`` folder and reads only the output of batches before it, so a
batch replayed after a failure writes the same rows again instead of
duplicating them.
"""
