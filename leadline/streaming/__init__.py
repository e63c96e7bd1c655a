"""Structured Streaming: raw landing, state-store aggregations and incremental maintenance."""
