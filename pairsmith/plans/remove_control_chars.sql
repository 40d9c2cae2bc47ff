SELECT prompt_id, regexp_replace(prompt, '[\x00-\x08\x0B-\x1F]', '', 'g') AS result FROM prompts
