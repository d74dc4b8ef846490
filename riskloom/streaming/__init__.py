"""Incremental (Structured Streaming) versions of the history roll-ups and
of scoring, with checkpointed progress and idempotent keyed merges."""
