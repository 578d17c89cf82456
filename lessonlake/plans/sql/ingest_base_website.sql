-- dwd_base_website: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM dim_log WHERE log = 'baswewebsite.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.siteid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.siteid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.siteid') AS BIGINT) END AS siteid,
  json_extract_string(value, '$.sitename') AS sitename,
  json_extract_string(value, '$.siteurl') AS siteurl,
  CASE WHEN json_extract_string(value, '$.delete') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.delete'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.delete') AS BIGINT) END AS delete,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.dn') AS dn
FROM good
