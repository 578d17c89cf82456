-- dwd_qz_member_paper_question: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM quiz_answer_log),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.userid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.userid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.userid') AS BIGINT) END AS userid,
  CASE WHEN json_extract_string(value, '$.paperviewid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.paperviewid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.paperviewid') AS BIGINT) END AS paperviewid,
  CASE WHEN json_extract_string(value, '$.chapterid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterid') AS BIGINT) END AS chapterid,
  CASE WHEN json_extract_string(value, '$.sitecourseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.sitecourseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sitecourseid') AS BIGINT) END AS sitecourseid,
  CASE WHEN json_extract_string(value, '$.questionid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.questionid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.questionid') AS BIGINT) END AS questionid,
  CASE WHEN json_extract_string(value, '$.majorid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.majorid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.majorid') AS BIGINT) END AS majorid,
  json_extract_string(value, '$.useranswer') AS useranswer,
  json_extract_string(value, '$.istrue') AS istrue,
  json_extract_string(value, '$.lasttime') AS lasttime,
  json_extract_string(value, '$.opertype') AS opertype,
  CASE WHEN json_extract_string(value, '$.paperid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.paperid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.paperid') AS BIGINT) END AS paperid,
  CASE WHEN json_extract_string(value, '$.spendtime') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.spendtime'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.spendtime') AS BIGINT) END AS spendtime,
  TRY_CAST(json_extract_string(value, '$.score') AS DECIMAL(10,1)) AS score,
  CASE WHEN json_extract_string(value, '$.question_answer') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.question_answer'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.question_answer') AS BIGINT) END AS question_answer,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
