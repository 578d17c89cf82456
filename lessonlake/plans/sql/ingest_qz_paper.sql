-- dwd_qz_paper: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzPaper.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.paperid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.paperid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.paperid') AS BIGINT) END AS paperid,
  CASE WHEN json_extract_string(value, '$.papercatid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.papercatid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.papercatid') AS BIGINT) END AS papercatid,
  CASE WHEN json_extract_string(value, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseid') AS BIGINT) END AS courseid,
  json_extract_string(value, '$.paperyear') AS paperyear,
  json_extract_string(value, '$.chapter') AS chapter,
  json_extract_string(value, '$.suitnum') AS suitnum,
  json_extract_string(value, '$.papername') AS papername,
  json_extract_string(value, '$.status') AS status,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  TRY_CAST(json_extract_string(value, '$.totalscore') AS DECIMAL(10,1)) AS totalscore,
  CASE WHEN json_extract_string(value, '$.chapterid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterid') AS BIGINT) END AS chapterid,
  CASE WHEN json_extract_string(value, '$.chapterlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterlistid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterlistid') AS BIGINT) END AS chapterlistid,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
