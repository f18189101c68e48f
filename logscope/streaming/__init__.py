"""Structured Streaming jobs: the consumer monitors, streaming ingest and landing,
and event-time metrics.  Each job checkpoints its progress and writes every
micro-batch so that a restart or a replayed batch replaces, never duplicates,
its output."""
