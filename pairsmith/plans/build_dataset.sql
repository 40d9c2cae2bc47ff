SELECT min(transcript_id) AS transcript_id, p AS prompt, ('R:' || md5(p)) AS response, arg_min_null(source, transcript_id) AS source, length(p)::BIGINT AS prompt_len, 34::BIGINT AS response_len
  FROM (SELECT transcript_id, source, substring(regexp_replace(c, '[\x00-\x08\x0B-\x1F]', '', 'g'), 1, 4096) AS p FROM (
    SELECT transcript_id, metadata.source AS source, trim(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(trim(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(trim(string_split(string_split(text, '<human>: ')[-1], '<bot>:')[1], (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->', '', 'g'), '(?i)(?:</?(?:p|br|div|li|ul|ol|h[1-6]|tr|td|th|title|nav|article|footer)\b[^<>]*>)+', chr(10), 'g'), '</?[A-Za-z][^<>]*>|<![^<>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&copy;', chr(169)), '&middot;', chr(183)), '&amp;', '&'), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '(?m)^```[^\n]*\n?', '', 'g'), '!?\[([^\]\n]*)\]\([^)\n]*\)', '\1', 'g'), '(?m)^ {0,3}(?:#{1,6}|>|[-*+]) +', '', 'g'), '\*\*([^* \n](?:[^*\n]*[^* \n])?)\*\*', '\1', 'g'), '\*([^* \n](?:[^*\n]*[^* \n])?)\*', '\1', 'g'), '`([^`\n]+)`', '\1', 'g'), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS c FROM transcripts WHERE text IS NOT NULL AND metadata.source IS NOT NULL)
    WHERE NOT (trim(c, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = '')) GROUP BY p
