-- dwd_qz_chapter_list: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzChapterList.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.chapterlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterlistid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterlistid') AS BIGINT) END AS chapterlistid,
  json_extract_string(value, '$.chapterlistname') AS chapterlistname,
  CASE WHEN json_extract_string(value, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseid') AS BIGINT) END AS courseid,
  CASE WHEN json_extract_string(value, '$.chapterallnum') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterallnum'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterallnum') AS BIGINT) END AS chapterallnum,
  json_extract_string(value, '$.sequence') AS sequence,
  json_extract_string(value, '$.status') AS status,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
