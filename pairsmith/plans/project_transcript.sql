SELECT transcript_id, text, metadata.source AS source FROM transcripts WHERE text IS NOT NULL AND metadata.source IS NOT NULL
