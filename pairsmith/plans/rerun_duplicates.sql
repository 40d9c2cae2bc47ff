SELECT prompt_id, sum(copies)::BIGINT AS pairs, count(DISTINCT run_id) AS runs, count(DISTINCT response) AS distinct_responses, (sum(copies) - count(*))::BIGINT AS exact_repeats
  FROM (SELECT run_id, prompt_id, prompt, response, model_settings, source, prompt_len, response_len, written_at, count(*) AS copies FROM pair_log WHERE prompt_id IS NOT NULL GROUP BY ALL)
  GROUP BY prompt_id HAVING sum(copies) > 1
