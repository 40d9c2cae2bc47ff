SELECT prompt_id, substring(prompt, 1, 4096) AS result FROM prompts
