SELECT run_id, file_name,
  CASE WHEN file_name LIKE '%\_fails.jsonl' ESCAPE '\' AND regexp_extract(file_name, '([^/]*)$', 1) LIKE 'conversations-%' THEN 'conversations'
       WHEN file_name LIKE '%\_fails.jsonl' ESCAPE '\' AND regexp_extract(file_name, '([^/]*)$', 1) LIKE 'pairs-%' THEN 'pairs' ELSE 'other' END AS kind,
  (CASE WHEN json_valid(line) THEN (CASE WHEN json_type(line::JSON) = 'VARCHAR' THEN json_extract_string(line::JSON, '$') END) END) AS prompt, (CASE WHEN json_valid(line) THEN (CASE WHEN json_type(line::JSON) = 'VARCHAR' THEN json_extract_string(line::JSON, '$') END) END) IS NOT NULL AS valid FROM failure_lines
