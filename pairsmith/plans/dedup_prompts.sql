SELECT min(prompt_id) AS prompt_id, prompt, arg_min_null(source, prompt_id) AS source FROM prompts WHERE prompt IS NOT NULL GROUP BY prompt
