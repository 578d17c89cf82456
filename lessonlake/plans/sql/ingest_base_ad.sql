-- dwd_base_ad: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM dim_log WHERE log = 'baseadlog.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.adid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.adid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.adid') AS BIGINT) END AS adid,
  json_extract_string(value, '$.adname') AS adname,
  json_extract_string(value, '$.dn') AS dn
FROM good
