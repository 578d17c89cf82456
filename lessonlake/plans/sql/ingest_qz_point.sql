-- dwd_qz_point: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzPoint.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.pointid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.pointid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.pointid') AS BIGINT) END AS pointid,
  CASE WHEN json_extract_string(value, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseid') AS BIGINT) END AS courseid,
  json_extract_string(value, '$.pointname') AS pointname,
  json_extract_string(value, '$.pointyear') AS pointyear,
  json_extract_string(value, '$.chapter') AS chapter,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.status') AS status,
  json_extract_string(value, '$.modifystatus') AS modifystatus,
  CASE WHEN json_extract_string(value, '$.excisenum') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.excisenum'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.excisenum') AS BIGINT) END AS excisenum,
  CASE WHEN json_extract_string(value, '$.pointlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.pointlistid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.pointlistid') AS BIGINT) END AS pointlistid,
  CASE WHEN json_extract_string(value, '$.chapterid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterid') AS BIGINT) END AS chapterid,
  coalesce(json_extract_string(value, '$.sequece'), json_extract_string(value, '$.sequence')) AS sequence,
  json_extract_string(value, '$.pointdescribe') AS pointdescribe,
  json_extract_string(value, '$.pointlevel') AS pointlevel,
  json_extract_string(value, '$.typelist') AS typelist,
  TRY_CAST(json_extract_string(value, '$.score') AS DECIMAL(10,1)) AS score,
  json_extract_string(value, '$.thought') AS thought,
  json_extract_string(value, '$.remid') AS remid,
  json_extract_string(value, '$.pointnamelist') AS pointnamelist,
  json_extract_string(value, '$.typelistids') AS typelistids,
  json_extract_string(value, '$.pointlist') AS pointlist,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
