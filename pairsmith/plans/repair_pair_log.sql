SELECT DISTINCT run_id, prompt_id, p AS prompt, response, max_tokens, source, length(p)::BIGINT AS prompt_len, length(response)::BIGINT AS response_len, written_at FROM (
  SELECT l.run_id, l.prompt_id, substring(regexp_replace(l.prompt, '[\x00-\x08\x0B-\x1F]', '', 'g'), 1, 4096) AS p, l.response,
    l.model_settings.max_tokens AS max_tokens, CASE WHEN l.source = '' THEN coalesce(q.source, '') ELSE l.source END AS source, l.written_at
  FROM pair_log l LEFT JOIN prompts q ON l.prompt_id = q.prompt_id)
