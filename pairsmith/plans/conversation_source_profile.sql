SELECT source, count(*) AS conversations, count(DISTINCT prompt) AS distinct_prompts, count_if(response = '') AS empty_responses, count_if(follow_up = '') AS empty_follow_ups, count_if(follow_up_response = '') AS empty_answers, avg(length(prompt)) AS avg_prompt_len, avg(length(response)) AS avg_response_len, avg(length(follow_up)) AS avg_follow_up_len, avg(length(follow_up_response)) AS avg_follow_up_response_len FROM conversation_log GROUP BY source
