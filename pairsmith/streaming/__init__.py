"""Incremental jobs with Structured Streaming: checkpointed, restartable, and exactly once on
their outputs."""
