SELECT run_id, prompt_id, ('R:' || md5('Write an insightful follow up question given the previous context: ' || prompt || response)) AS follow_up FROM conversation_log
