SELECT run_id, file_name, p AS prompt, ('R:' || md5(p)) AS response, length(p)::BIGINT AS prompt_len, 34::BIGINT AS response_len FROM (
  SELECT run_id, file_name, substring(regexp_replace(d, '[\x00-\x08\x0B-\x1F]', '', 'g'), 1, 4096) AS p FROM (SELECT run_id, file_name, (CASE WHEN json_valid(line) THEN (CASE WHEN json_type(line::JSON) = 'VARCHAR' THEN json_extract_string(line::JSON, '$') END) END) AS d FROM failure_lines)
  WHERE d IS NOT NULL AND NOT (trim(d, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = ''))
