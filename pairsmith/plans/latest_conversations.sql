SELECT prompt_id, prompt, response, follow_up, follow_up_response, source, run_id FROM (
  SELECT *, row_number() OVER (PARTITION BY prompt_id ORDER BY run_id DESC, written_at DESC, prompt ASC, response ASC,
    follow_up ASC, follow_up_response ASC, source ASC) AS rn
  FROM conversation_log)
WHERE rn = 1
