SELECT source, CASE WHEN n = 0 THEN '0' WHEN n <= 63 THEN '1-63' WHEN n <= 255 THEN '64-255' WHEN n <= 1023 THEN '256-1023'
  WHEN n <= 4095 THEN '1024-4095' WHEN n = 4096 THEN '4096' ELSE 'over_4096' END AS bucket, count(*) AS prompts
FROM (SELECT source, length(prompt) AS n FROM prompts WHERE prompt IS NOT NULL)
GROUP BY ALL
