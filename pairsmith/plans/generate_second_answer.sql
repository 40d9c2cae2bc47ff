SELECT run_id, prompt_id, ('R:' || md5(prompt || response || follow_up)) AS follow_up_response FROM conversation_log
