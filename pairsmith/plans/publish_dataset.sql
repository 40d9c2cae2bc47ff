WITH records AS (
  SELECT 0 AS is_pair, prompt, response, follow_up, follow_up_response, source, written_at, run_id FROM conversation_log
  UNION ALL SELECT 1, prompt, response, NULL, NULL, source, written_at, run_id FROM pair_log),
sanitized AS (SELECT * REPLACE (substring(regexp_replace(prompt, '[\x00-\x08\x0B-\x1F]', '', 'g'), 1, 4096) AS prompt) FROM records),
filled AS (SELECT * FROM sanitized WHERE trim(prompt, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> '' AND trim(response, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> ''
  AND (is_pair = 1 OR (trim(follow_up, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> '' AND trim(follow_up_response, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> '')))
SELECT prompt, response, follow_up, follow_up_response, source FROM filled
QUALIFY row_number() OVER (PARTITION BY prompt ORDER BY is_pair, written_at DESC, run_id DESC, response, follow_up, follow_up_response, source) = 1
