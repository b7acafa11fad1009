"""Structured Streaming jobs: the promotion file stream, word streams and
receipt streams, with idempotent per-batch sinks and checkpointed state."""
