SELECT prompt, response, model_settings.max_tokens AS max_tokens, source, prompt_len, response_len FROM pair_log
