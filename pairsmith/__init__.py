"""Build instruction and conversation datasets with Spark.

Prompts are extracted from tagged chat transcripts or raw JSON Lines drops,
validated, cleaned and deduplicated, profiled and mapped for quality review,
and answered by a language model that the caller supplies, giving pair and
conversation records with their failures and provenance, in batch or
incrementally with Structured Streaming.
"""
