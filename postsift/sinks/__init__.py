"""Sinks: run directories, compaction and plain-text archives."""
