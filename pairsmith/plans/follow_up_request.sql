SELECT run_id, prompt_id, 'Write an insightful follow up question given the previous context: ' || prompt || response AS request FROM conversation_log
