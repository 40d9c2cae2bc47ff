SELECT prompt, source FROM prompts
