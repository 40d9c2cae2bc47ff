WITH attempts AS (
  SELECT (CASE WHEN json_valid(line) THEN (CASE WHEN json_type(line::JSON) = 'VARCHAR' THEN json_extract_string(line::JSON, '$') END) END) AS prompt, written_at, false AS good
  FROM (SELECT DISTINCT * FROM failure_lines)
  UNION ALL SELECT prompt, written_at, true FROM (SELECT DISTINCT * FROM pair_log)
  UNION ALL SELECT prompt, written_at, true FROM (SELECT DISTINCT * FROM conversation_log)),
sanitized AS (SELECT substring(regexp_replace(prompt, '[\x00-\x08\x0B-\x1F]', '', 'g'), 1, 4096) AS prompt, written_at, good FROM attempts WHERE prompt IS NOT NULL),
failed AS (SELECT prompt, min(written_at) AS since FROM sanitized WHERE NOT good GROUP BY prompt)
SELECT prompt, count(*) FILTER (written_at > since) AS retries, coalesce(bool_or(good) FILTER (written_at > since), false) AS succeeded
FROM failed JOIN sanitized USING (prompt) GROUP BY prompt
