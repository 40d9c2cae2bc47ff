SELECT conv_id, trim(string_split(string_split(t, '<human>: ')[-1], '<bot>:')[1], (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS prompt, 'conversations/' || conv_id::VARCHAR AS source FROM (
  SELECT conv_id, string_agg(CASE WHEN role = 'user' THEN '<human>: ' || coalesce(text, '') WHEN role = 'assistant' THEN '<bot>: ' || coalesce(text, '') ELSE coalesce(text, '') END, chr(10) ORDER BY turn NULLS LAST, role NULLS LAST, coalesce(text, '')) AS t
  FROM conversations GROUP BY conv_id)
