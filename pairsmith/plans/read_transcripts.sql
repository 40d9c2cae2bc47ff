SELECT transcript_id, text, metadata.source AS source, CASE WHEN text IS NULL THEN 'missing_text' WHEN metadata IS NULL OR metadata.source IS NULL THEN 'missing_source' ELSE 'ok' END AS status FROM transcripts
