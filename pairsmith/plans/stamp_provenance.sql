SELECT prompt_id, source, -1::BIGINT AS max_tokens FROM prompts
