-- dwd_sale_course: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM dim_log WHERE log = 'salecourse.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseid') AS BIGINT) END AS courseid,
  json_extract_string(value, '$.coursename') AS coursename,
  json_extract_string(value, '$.status') AS status,
  CASE WHEN json_extract_string(value, '$.pointlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.pointlistid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.pointlistid') AS BIGINT) END AS pointlistid,
  CASE WHEN json_extract_string(value, '$.majorid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.majorid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.majorid') AS BIGINT) END AS majorid,
  CASE WHEN json_extract_string(value, '$.chapterid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterid') AS BIGINT) END AS chapterid,
  json_extract_string(value, '$.chaptername') AS chaptername,
  CASE WHEN json_extract_string(value, '$.edusubjectid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.edusubjectid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.edusubjectid') AS BIGINT) END AS edusubjectid,
  json_extract_string(value, '$.edusubjectname') AS edusubjectname,
  CASE WHEN json_extract_string(value, '$.teacherid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.teacherid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.teacherid') AS BIGINT) END AS teacherid,
  json_extract_string(value, '$.teachername') AS teachername,
  json_extract_string(value, '$.coursemanager') AS coursemanager,
  TRY_CAST(json_extract_string(value, '$.money') AS DECIMAL(20,4)) AS money,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
