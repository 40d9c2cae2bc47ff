SELECT prompt, response, model_settings, source, length(prompt)::BIGINT AS prompt_len, length(response)::BIGINT AS response_len FROM pair_log
