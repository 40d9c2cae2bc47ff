SELECT run_id, kind, count(*) AS lines, count(prompt) AS valid, count(DISTINCT prompt) AS distinct_prompts, min(written_at) AS first_at, max(written_at) AS last_at FROM (
  SELECT run_id, written_at,
  CASE WHEN file_name LIKE '%\_fails.jsonl' ESCAPE '\' AND regexp_extract(file_name, '([^/]*)$', 1) LIKE 'conversations-%' THEN 'conversations'
       WHEN file_name LIKE '%\_fails.jsonl' ESCAPE '\' AND regexp_extract(file_name, '([^/]*)$', 1) LIKE 'pairs-%' THEN 'pairs' ELSE 'other' END AS kind,
  (CASE WHEN json_valid(line) THEN (CASE WHEN json_type(line::JSON) = 'VARCHAR' THEN json_extract_string(line::JSON, '$') END) END) AS prompt FROM failure_lines) GROUP BY run_id, kind
