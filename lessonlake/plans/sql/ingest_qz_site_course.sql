-- dwd_qz_site_course: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzSiteCourse.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.sitecourseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.sitecourseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sitecourseid') AS BIGINT) END AS sitecourseid,
  CASE WHEN json_extract_string(value, '$.siteid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.siteid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.siteid') AS BIGINT) END AS siteid,
  CASE WHEN json_extract_string(value, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseid') AS BIGINT) END AS courseid,
  json_extract_string(value, '$.sitecoursename') AS sitecoursename,
  json_extract_string(value, '$.coursechapter') AS coursechapter,
  json_extract_string(value, '$.sequence') AS sequence,
  json_extract_string(value, '$.status') AS status,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.helppaperstatus') AS helppaperstatus,
  json_extract_string(value, '$.servertype') AS servertype,
  CASE WHEN json_extract_string(value, '$.boardid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.boardid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.boardid') AS BIGINT) END AS boardid,
  json_extract_string(value, '$.showstatus') AS showstatus,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
