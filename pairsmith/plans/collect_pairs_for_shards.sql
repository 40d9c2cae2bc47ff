SELECT prompt_id, shard_id, p AS prompt, ('R:' || md5(p)) AS response, length(p)::BIGINT AS prompt_len, 34::BIGINT AS response_len FROM (
  SELECT prompt_id, ((row_number() OVER (ORDER BY prompt_id) - 1) // 200)::BIGINT AS shard_id, substring(regexp_replace(prompt, '[\x00-\x08\x0B-\x1F]', '', 'g'), 1, 4096) AS p
  FROM prompts WHERE prompt IS NOT NULL AND NOT (trim(prompt, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = '')) WHERE shard_id BETWEEN 0 AND 1
