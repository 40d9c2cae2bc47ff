SELECT prompt_id, CASE WHEN md5(prompt) LIKE '0%' THEN 'failed' ELSE 'ok' END AS status, CASE WHEN md5(prompt) LIKE '0%' THEN NULL ELSE ('R:' || md5(prompt)) END AS response FROM prompts WHERE prompt IS NOT NULL
