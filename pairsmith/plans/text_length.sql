SELECT prompt_id, length(prompt)::BIGINT AS prompt_len FROM prompts
