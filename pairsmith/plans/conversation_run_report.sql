SELECT run_id, count(*) AS conversations, count(DISTINCT prompt_id) AS distinct_prompts, count_if(follow_up_response = '') AS empty_answers, count_if(source = '') AS empty_sources, min(written_at) AS first_at, max(written_at) AS last_at FROM conversation_log GROUP BY run_id
