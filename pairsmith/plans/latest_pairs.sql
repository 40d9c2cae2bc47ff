SELECT prompt, response, model_settings.max_tokens AS max_tokens, source, prompt_len, response_len, run_id FROM (
  SELECT *, row_number() OVER (PARTITION BY prompt ORDER BY run_id DESC, written_at DESC, response ASC, source ASC,
    model_settings.max_tokens ASC NULLS FIRST, prompt_len ASC, response_len ASC) AS rn
  FROM pair_log)
WHERE rn = 1
