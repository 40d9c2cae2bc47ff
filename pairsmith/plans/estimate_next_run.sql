WITH todo AS (
  SELECT source, length(substring(regexp_replace(prompt, '[\x00-\x08\x0B-\x1F]', '', 'g'), 1, 4096)) AS n FROM prompts
  WHERE prompt IS NOT NULL AND trim(prompt, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> '' AND prompt_id NOT IN (SELECT prompt_id FROM pair_log WHERE prompt_id IS NOT NULL)),
sent AS (SELECT source, count(*) AS prompts, sum(n)::BIGINT AS prompt_chars FROM todo GROUP BY source)
SELECT source, prompts, prompt_chars, prompts * coalesce(
  (SELECT avg(length(response)) FROM pair_log l WHERE l.source = s.source AND l.source <> ''), (SELECT avg(length(response)) FROM pair_log)) AS response_chars
FROM sent s
