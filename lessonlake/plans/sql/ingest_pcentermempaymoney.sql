-- dwd_pcentermempaymoney: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM member_paymoney_log),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.uid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.uid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.uid') AS BIGINT) END AS uid,
  json_extract_string(value, '$.paymoney') AS paymoney,
  CASE WHEN json_extract_string(value, '$.siteid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.siteid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.siteid') AS BIGINT) END AS siteid,
  CASE WHEN json_extract_string(value, '$.vip_id') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.vip_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.vip_id') AS BIGINT) END AS vip_id,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
