WITH whole AS (
  SELECT run_id, prompt_id, prompt, response, model_settings, source, prompt_len, response_len, written_at, count(*) AS copies
  FROM pair_log GROUP BY ALL),
pairs AS (
  SELECT run_id, sum(copies)::BIGINT AS pairs, count(DISTINCT prompt) AS distinct_prompts, (sum(copies) - count(*))::BIGINT AS repeated_rows
  FROM whole GROUP BY run_id),
fails AS (
  SELECT run_id, count(*) AS failures FROM failure_lines
  WHERE regexp_extract(file_name, '([^/]*)$', 1) LIKE 'pairs-%' GROUP BY run_id)
SELECT coalesce(p.run_id, f.run_id) AS run_id, coalesce(pairs, 0)::BIGINT AS pairs, coalesce(distinct_prompts, 0)::BIGINT AS distinct_prompts,
  coalesce(repeated_rows, 0)::BIGINT AS repeated_rows, coalesce(failures, 0)::BIGINT AS failures
FROM pairs p FULL JOIN fails f ON p.run_id = f.run_id
