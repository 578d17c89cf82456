-- dwd_vip_level: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM dim_log WHERE log = 'pcenterMemViplevel.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.vip_id') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.vip_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.vip_id') AS BIGINT) END AS vip_id,
  json_extract_string(value, '$.vip_level') AS vip_level,
  json_extract_string(value, '$.start_time') AS start_time,
  json_extract_string(value, '$.end_time') AS end_time,
  json_extract_string(value, '$.last_modify_time') AS last_modify_time,
  json_extract_string(value, '$.max_free') AS max_free,
  json_extract_string(value, '$.min_free') AS min_free,
  json_extract_string(value, '$.next_level') AS next_level,
  json_extract_string(value, '$.operator') AS operator,
  json_extract_string(value, '$.dn') AS dn
FROM good
