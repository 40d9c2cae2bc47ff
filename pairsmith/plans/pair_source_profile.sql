SELECT source, count(*) AS pairs, count(DISTINCT prompt) AS distinct_prompts, count_if(response = '') AS empty_responses, count_if(prompt_len = 4096) AS at_cap, avg(prompt_len) AS avg_prompt_len, avg(response_len) AS avg_response_len FROM pair_log GROUP BY source
