-- dwd_qz_course_edusubject: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzCourseEduSubject.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.courseeduid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseeduid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseeduid') AS BIGINT) END AS courseeduid,
  CASE WHEN json_extract_string(value, '$.edusubjectid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.edusubjectid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.edusubjectid') AS BIGINT) END AS edusubjectid,
  CASE WHEN json_extract_string(value, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseid') AS BIGINT) END AS courseid,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  CASE WHEN json_extract_string(value, '$.majorid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.majorid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.majorid') AS BIGINT) END AS majorid,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
