"""Structured Streaming jobs.

Every job reads a streaming DataFrame, keeps its progress in a checkpoint and
writes through a sink that is exactly-once across restarts: the file sink's
commit log, or ``foreachBatch`` writes that replace the directory of their
batch id on a retry. Deduplication state is bounded by an event-time horizon.
"""
