"""Readers and writers for the dataset's JSON Lines files: transcripts, prompt records, pairs,
conversations and failure sinks, with their on-disk keys."""
