-- dwd_member_regtype: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM member_regtype_log),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.uid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.uid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.uid') AS BIGINT) END AS uid,
  json_extract_string(value, '$.appkey') AS appkey,
  json_extract_string(value, '$.appregurl') AS appregurl,
  json_extract_string(value, '$.bdp_uuid') AS bdp_uuid,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.isranreg') AS isranreg,
  json_extract_string(value, '$.regsource') AS regsource,
  CASE json_extract_string(value, '$.regsource') WHEN '1' THEN 'PC' WHEN '2' THEN 'Mobile' WHEN '3' THEN 'App' WHEN '4' THEN 'WeChat' ELSE 'other' END AS regsourcename,
  CASE WHEN json_extract_string(value, '$.websiteid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.websiteid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.websiteid') AS BIGINT) END AS websiteid,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
