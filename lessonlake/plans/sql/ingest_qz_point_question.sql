-- dwd_qz_point_question: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzPointQuestion.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.pointid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.pointid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.pointid') AS BIGINT) END AS pointid,
  CASE WHEN json_extract_string(value, '$.questionid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.questionid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.questionid') AS BIGINT) END AS questionid,
  CASE WHEN json_extract_string(value, '$.questype') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.questype'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.questype') AS BIGINT) END AS questype,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
