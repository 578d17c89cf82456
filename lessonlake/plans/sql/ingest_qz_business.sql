-- dwd_qz_business: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzBusiness.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.businessid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.businessid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.businessid') AS BIGINT) END AS businessid,
  json_extract_string(value, '$.businessname') AS businessname,
  json_extract_string(value, '$.sequence') AS sequence,
  json_extract_string(value, '$.status') AS status,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  CASE WHEN json_extract_string(value, '$.siteid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.siteid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.siteid') AS BIGINT) END AS siteid,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
