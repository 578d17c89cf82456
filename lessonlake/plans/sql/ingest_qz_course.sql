-- dwd_qz_course: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzCourse.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseid') AS BIGINT) END AS courseid,
  CASE WHEN json_extract_string(value, '$.majorid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.majorid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.majorid') AS BIGINT) END AS majorid,
  json_extract_string(value, '$.coursename') AS coursename,
  json_extract_string(value, '$.coursechapter') AS coursechapter,
  coalesce(json_extract_string(value, '$.sequnece'), json_extract_string(value, '$.sequence')) AS sequence,
  json_extract_string(value, '$.isadvc') AS isadvc,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.status') AS status,
  CASE WHEN json_extract_string(value, '$.chapterlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterlistid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterlistid') AS BIGINT) END AS chapterlistid,
  CASE WHEN json_extract_string(value, '$.pointlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.pointlistid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.pointlistid') AS BIGINT) END AS pointlistid,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
