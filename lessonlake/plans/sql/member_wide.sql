-- Daily member wide table for the latest member day.
WITH
dwd_member AS (
WITH raw AS (SELECT value FROM member_log),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.uid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.uid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.uid') AS BIGINT) END AS uid,
  CASE WHEN json_extract_string(value, '$.ad_id') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.ad_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.ad_id') AS BIGINT) END AS ad_id,
  json_extract_string(value, '$.birthday') AS birthday,
  json_extract_string(value, '$.email') AS email,
  CASE WHEN length(json_extract_string(value, '$.fullname')) > 0 THEN substring(json_extract_string(value, '$.fullname'), 1, 1) || 'xx' END AS fullname,
  json_extract_string(value, '$.iconurl') AS iconurl,
  json_extract_string(value, '$.lastlogin') AS lastlogin,
  json_extract_string(value, '$.mailaddr') AS mailaddr,
  json_extract_string(value, '$.memberlevel') AS memberlevel,
  CASE WHEN json_extract_string(value, '$.password') IS NOT NULL THEN '******' END AS password,
  json_extract_string(value, '$.paymoney') AS paymoney,
  CASE WHEN length(json_extract_string(value, '$.phone')) >= 11 THEN substring(json_extract_string(value, '$.phone'), 1, 3) || '*****' || substring(json_extract_string(value, '$.phone'), 8, 4) END AS phone,
  json_extract_string(value, '$.qq') AS qq,
  json_extract_string(value, '$.register') AS register,
  json_extract_string(value, '$.regupdatetime') AS regupdatetime,
  json_extract_string(value, '$.unitname') AS unitname,
  json_extract_string(value, '$.userip') AS userip,
  json_extract_string(value, '$.zipcode') AS zipcode,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
dwd_member_regtype AS (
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
),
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
dwd_base_ad AS (
WITH raw AS (SELECT value FROM dim_log WHERE log = 'baseadlog.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.adid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.adid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.adid') AS BIGINT) END AS adid,
  json_extract_string(value, '$.adname') AS adname,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
dwd_base_website AS (
WITH raw AS (SELECT value FROM dim_log WHERE log = 'baswewebsite.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.siteid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.siteid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.siteid') AS BIGINT) END AS siteid,
  json_extract_string(value, '$.sitename') AS sitename,
  json_extract_string(value, '$.siteurl') AS siteurl,
  CASE WHEN json_extract_string(value, '$.delete') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.delete'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.delete') AS BIGINT) END AS delete,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.creator') AS creator,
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
params AS (SELECT max(dt) AS dt FROM dwd_member),
m AS (
  SELECT * EXCLUDE (rn, paymoney) FROM (
    SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY uid NULLS FIRST, ad_id NULLS FIRST, birthday NULLS FIRST, email NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, paymoney NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS rn
    FROM dwd_member WHERE dt = (SELECT dt FROM params)) WHERE rn = 1),
reg AS (
  SELECT uid, dn, appkey, appregurl, bdp_uuid, createtime AS reg_createtime, isranreg, regsource, regsourcename, websiteid
  FROM (SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY createtime IS NULL, createtime, appkey NULLS FIRST,
          appregurl NULLS FIRST, bdp_uuid NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST,
          regsourcename NULLS FIRST, websiteid NULLS FIRST, dt NULLS FIRST) AS rn
        FROM dwd_member_regtype) WHERE rn = 1),
pay AS (
  SELECT uid, dn, CAST(sum(TRY_CAST(paymoney AS DECIMAL(20,4))) AS DECIMAL(20,4)) AS paymoney
  FROM dwd_pcentermempaymoney GROUP BY uid, dn),
vmatch AS (
  SELECT i.uid, i.dn, l.* EXCLUDE (dn)
  FROM (SELECT DISTINCT uid, dn, vip_id FROM dwd_pcentermempaymoney) i
  JOIN dwd_vip_level l ON l.vip_id = i.vip_id AND l.dn = i.dn),
vagg AS (
  SELECT uid, dn, max(vip_level) AS vip_level, min(start_time) AS vip_start_time, max(end_time) AS vip_end_time,
         max(last_modify_time) AS vip_last_modify_time, max(next_level) AS vip_next_level
  FROM vmatch GROUP BY uid, dn),
vleast AS (
  SELECT uid, dn, vip_id, max_free AS vip_max_free, min_free AS vip_min_free, operator AS vip_operator
  FROM (SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY vip_id NULLS FIRST, max_free NULLS FIRST,
          min_free NULLS FIRST, operator NULLS FIRST) AS rn FROM vmatch) WHERE rn = 1),
ad AS (
  SELECT adid, dn, adname FROM (SELECT *, row_number() OVER (PARTITION BY adid, dn ORDER BY adname NULLS FIRST) AS rn
  FROM dwd_base_ad) WHERE rn = 1),
site AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY siteid, dn ORDER BY sitename NULLS FIRST,
    siteurl NULLS FIRST, "delete" NULLS FIRST, createtime NULLS FIRST, creator NULLS FIRST) AS rn
  FROM dwd_base_website) WHERE rn = 1),
wide AS (
  SELECT m.uid, m.ad_id, m.fullname, m.iconurl, m.lastlogin, m.mailaddr, m.memberlevel, m.password, pay.paymoney,
         m.phone, m.qq, m.register, m.regupdatetime, m.unitname, m.userip, m.zipcode, reg.appkey, reg.appregurl,
         reg.bdp_uuid, reg.reg_createtime, reg.isranreg, reg.regsource, reg.regsourcename, ad.adname, site.siteid,
         site.sitename, site.siteurl, site."delete" AS site_delete, site.createtime AS site_createtime,
         site.creator AS site_creator, vleast.vip_id, vagg.vip_level, vagg.vip_start_time, vagg.vip_end_time,
         vagg.vip_last_modify_time, vleast.vip_max_free, vleast.vip_min_free, vagg.vip_next_level,
         vleast.vip_operator, m.dt, m.dn
  FROM m
  LEFT JOIN reg ON reg.uid = m.uid AND reg.dn = m.dn
  LEFT JOIN pay ON pay.uid = m.uid AND pay.dn = m.dn
  LEFT JOIN vagg ON vagg.uid = m.uid AND vagg.dn = m.dn
  LEFT JOIN vleast ON vleast.uid = m.uid AND vleast.dn = m.dn
  LEFT JOIN ad ON ad.adid = m.ad_id AND ad.dn = m.dn
  LEFT JOIN site ON site.siteid = reg.websiteid AND site.dn = m.dn)
SELECT * FROM wide
