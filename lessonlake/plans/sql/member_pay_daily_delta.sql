-- Payment delta rows of the latest payment day.
WITH
dwd_pcentermempaymoney AS (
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
),
dwd_vip_level AS (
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
),
deltas AS (
  SELECT p.uid, p.dn, p.dt, CAST(sum(TRY_CAST(p.paymoney AS DECIMAL(20,4))) AS DECIMAL(20,4)) AS paymoney, max(l.vip_level) AS vip_level,
         strftime(strptime(p.dt, '%Y%m%d'), '%Y-%m-%d') AS start_time
  FROM dwd_pcentermempaymoney p JOIN dwd_vip_level l ON l.vip_id = p.vip_id AND l.dn = p.dn
  GROUP BY p.uid, p.dn, p.dt)

SELECT uid, paymoney, vip_level, start_time, '9999-12-31' AS end_time, dn FROM deltas
WHERE dt = (SELECT max(dt) FROM dwd_pcentermempaymoney)
