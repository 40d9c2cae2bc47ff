SELECT transcript_id, string_split(text, '<human>: ')[-1] AS result FROM transcripts
