-- dwd_qz_paper_view: typed rows of every line that is exactly one JSON object.
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzPaperView.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.paperviewid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.paperviewid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.paperviewid') AS BIGINT) END AS paperviewid,
  CASE WHEN json_extract_string(value, '$.paperid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.paperid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.paperid') AS BIGINT) END AS paperid,
  json_extract_string(value, '$.paperviewname') AS paperviewname,
  json_extract_string(value, '$.paperparam') AS paperparam,
  json_extract_string(value, '$.openstatus') AS openstatus,
  json_extract_string(value, '$.explainurl') AS explainurl,
  json_extract_string(value, '$.iscontest') AS iscontest,
  json_extract_string(value, '$.contesttime') AS contesttime,
  json_extract_string(value, '$.conteststarttime') AS conteststarttime,
  json_extract_string(value, '$.contestendtime') AS contestendtime,
  json_extract_string(value, '$.contesttimelimit') AS contesttimelimit,
  CASE WHEN json_extract_string(value, '$.dayiid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.dayiid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.dayiid') AS BIGINT) END AS dayiid,
  json_extract_string(value, '$.status') AS status,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  CASE WHEN json_extract_string(value, '$.paperviewcatid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.paperviewcatid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.paperviewcatid') AS BIGINT) END AS paperviewcatid,
  json_extract_string(value, '$.modifystatus') AS modifystatus,
  json_extract_string(value, '$.description') AS description,
  json_extract_string(value, '$.papertype') AS papertype,
  json_extract_string(value, '$.downurl') AS downurl,
  json_extract_string(value, '$.paperuse') AS paperuse,
  json_extract_string(value, '$.paperdifficult') AS paperdifficult,
  json_extract_string(value, '$.testreport') AS testreport,
  json_extract_string(value, '$.paperuseshow') AS paperuseshow,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
