SELECT prompt, response, follow_up, follow_up_response, source FROM conversation_log
