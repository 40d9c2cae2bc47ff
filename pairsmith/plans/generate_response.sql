SELECT prompt_id, ('R:' || md5(prompt)) AS response, -1::BIGINT AS max_tokens FROM prompts WHERE prompt IS NOT NULL
