-- dwd_qz_question_type: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzQuestionType.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.quesviewtype') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.quesviewtype'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.quesviewtype') AS BIGINT) END AS quesviewtype,
  json_extract_string(value, '$.viewtypename') AS viewtypename,
  CASE WHEN json_extract_string(value, '$.questypeid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.questypeid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.questypeid') AS BIGINT) END AS questypeid,
  json_extract_string(value, '$.description') AS description,
  json_extract_string(value, '$.status') AS status,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.papertypename') AS papertypename,
  json_extract_string(value, '$.sequence') AS sequence,
  json_extract_string(value, '$.remark') AS remark,
  json_extract_string(value, '$.splitscoretype') AS splitscoretype,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
