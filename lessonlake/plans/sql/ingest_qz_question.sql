-- dwd_qz_question: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzQuestion.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.questionid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.questionid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.questionid') AS BIGINT) END AS questionid,
  CASE WHEN json_extract_string(value, '$.parentid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.parentid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.parentid') AS BIGINT) END AS parentid,
  CASE WHEN json_extract_string(value, '$.questypeid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.questypeid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.questypeid') AS BIGINT) END AS questypeid,
  CASE WHEN json_extract_string(value, '$.quesviewtype') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.quesviewtype'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.quesviewtype') AS BIGINT) END AS quesviewtype,
  json_extract_string(value, '$.content') AS content,
  json_extract_string(value, '$.answer') AS answer,
  json_extract_string(value, '$.analysis') AS analysis,
  json_extract_string(value, '$.limitminute') AS limitminute,
  CASE WHEN json_extract_string(value, '$.score') IS NULL THEN CAST(0 AS DECIMAL(10,1)) ELSE TRY_CAST(json_extract_string(value, '$.score') AS DECIMAL(10,1)) END AS score,
  CASE WHEN json_extract_string(value, '$.splitscore') IS NULL THEN CAST(0 AS DECIMAL(10,1)) ELSE TRY_CAST(json_extract_string(value, '$.splitscore') AS DECIMAL(10,1)) END AS splitscore,
  json_extract_string(value, '$.status') AS status,
  CASE WHEN json_extract_string(value, '$.optnum') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.optnum'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.optnum') AS BIGINT) END AS optnum,
  json_extract_string(value, '$.lecture') AS lecture,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.modifystatus') AS modifystatus,
  json_extract_string(value, '$.attanswer') AS attanswer,
  json_extract_string(value, '$.questag') AS questag,
  json_extract_string(value, '$.vanalysisaddr') AS vanalysisaddr,
  json_extract_string(value, '$.difficulty') AS difficulty,
  json_extract_string(value, '$.quesskill') AS quesskill,
  json_extract_string(value, '$.vdeoaddr') AS vdeoaddr,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
