SELECT prompt_id, prompt FROM prompts WHERE prompt IS NOT NULL AND md5(prompt) LIKE '0%'
