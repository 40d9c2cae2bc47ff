SELECT prompt, response, f AS follow_up, ('R:' || md5(prompt || response || f)) AS follow_up_response, source FROM (
  SELECT DISTINCT prompt, response, source, ('R:' || md5('Write an insightful follow up question given the previous context: ' || prompt || response)) AS f FROM pair_log)
