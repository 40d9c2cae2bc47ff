SELECT transcript_id, string_split(text, '<bot>:')[1] AS result FROM transcripts
