-- dwd_course_shopping_cart: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM course_cart_log),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseid') AS BIGINT) END AS courseid,
  json_extract_string(value, '$.orderid') AS orderid,
  json_extract_string(value, '$.coursename') AS coursename,
  TRY_CAST(json_extract_string(value, '$.discount') AS DECIMAL(20,4)) AS discount,
  TRY_CAST(json_extract_string(value, '$.sellmoney') AS DECIMAL(20,4)) AS sellmoney,
  try_strptime(json_extract_string(value, '$.createtime'), '%Y-%m-%d %H:%M:%S') AS createtime,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
