-- dwd_course_pay: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM course_pay_log),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  json_extract_string(value, '$.orderid') AS orderid,
  TRY_CAST(json_extract_string(value, '$.discount') AS DECIMAL(20,4)) AS discount,
  TRY_CAST(json_extract_string(value, '$.paymoney') AS DECIMAL(20,4)) AS paymoney,
  try_strptime(coalesce(json_extract_string(value, '$.createtime'), json_extract_string(value, '$.createitme')), '%Y-%m-%d %H:%M:%S') AS createtime,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
