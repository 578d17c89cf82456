-- dwd_qz_chapter: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzChapter.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.chapterid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterid') AS BIGINT) END AS chapterid,
  CASE WHEN json_extract_string(value, '$.chapterlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterlistid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterlistid') AS BIGINT) END AS chapterlistid,
  json_extract_string(value, '$.chaptername') AS chaptername,
  json_extract_string(value, '$.sequence') AS sequence,
  json_extract_string(value, '$.showstatus') AS showstatus,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  CASE WHEN json_extract_string(value, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseid') AS BIGINT) END AS courseid,
  CASE WHEN json_extract_string(value, '$.chapternum') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapternum'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapternum') AS BIGINT) END AS chapternum,
  CASE WHEN json_extract_string(value, '$.outchapterid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.outchapterid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.outchapterid') AS BIGINT) END AS outchapterid,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
