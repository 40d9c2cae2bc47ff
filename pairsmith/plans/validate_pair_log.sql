SELECT run_id, prompt_id, written_at, issue FROM (
  SELECT run_id, prompt_id, written_at, unnest(list_filter([
    CASE WHEN prompt_len <> length(prompt) OR response_len <> length(response) THEN 'length_mismatch' END,
    CASE WHEN length(prompt) > 4096 THEN 'over_cap' END,
    CASE WHEN regexp_matches(prompt, '[\x00-\x08\x0B-\x1F]') THEN 'control_chars' END,
    CASE WHEN (trim(prompt, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = '') THEN 'blank_prompt' END,
    CASE WHEN model_settings IS NULL OR model_settings.max_tokens IS NULL THEN 'missing_settings' END,
    CASE WHEN response = '' THEN 'empty_response' END], lambda x: x IS NOT NULL)) AS issue FROM pair_log)
