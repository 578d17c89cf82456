-- dwd_qz_center: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzCenter.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.centerid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.centerid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.centerid') AS BIGINT) END AS centerid,
  json_extract_string(value, '$.centername') AS centername,
  json_extract_string(value, '$.centeryear') AS centeryear,
  json_extract_string(value, '$.centertype') AS centertype,
  json_extract_string(value, '$.openstatus') AS openstatus,
  json_extract_string(value, '$.centerparam') AS centerparam,
  json_extract_string(value, '$.description') AS description,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.sequence') AS sequence,
  json_extract_string(value, '$.provideuser') AS provideuser,
  json_extract_string(value, '$.centerviewtype') AS centerviewtype,
  json_extract_string(value, '$.stage') AS stage,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
