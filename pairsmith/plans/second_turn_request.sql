SELECT run_id, prompt_id, prompt || response || follow_up AS request FROM conversation_log
