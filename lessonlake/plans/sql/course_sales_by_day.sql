-- Cart lines, paid lines and sold amounts per course, day and tenant.
WITH
dwd_course_shopping_cart AS (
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
),
dwd_sale_course AS (
WITH raw AS (SELECT value FROM dim_log WHERE log = 'salecourse.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseid') AS BIGINT) END AS courseid,
  json_extract_string(value, '$.coursename') AS coursename,
  json_extract_string(value, '$.status') AS status,
  CASE WHEN json_extract_string(value, '$.pointlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.pointlistid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.pointlistid') AS BIGINT) END AS pointlistid,
  CASE WHEN json_extract_string(value, '$.majorid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.majorid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.majorid') AS BIGINT) END AS majorid,
  CASE WHEN json_extract_string(value, '$.chapterid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterid') AS BIGINT) END AS chapterid,
  json_extract_string(value, '$.chaptername') AS chaptername,
  CASE WHEN json_extract_string(value, '$.edusubjectid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.edusubjectid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.edusubjectid') AS BIGINT) END AS edusubjectid,
  json_extract_string(value, '$.edusubjectname') AS edusubjectname,
  CASE WHEN json_extract_string(value, '$.teacherid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.teacherid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.teacherid') AS BIGINT) END AS teacherid,
  json_extract_string(value, '$.teachername') AS teachername,
  json_extract_string(value, '$.coursemanager') AS coursemanager,
  TRY_CAST(json_extract_string(value, '$.money') AS DECIMAL(20,4)) AS money,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
dwd_course_pay AS (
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
),
joined AS (
  SELECT c.courseid, s.coursename, s.status, s.pointlistid, s.majorid, s.chapterid, s.chaptername, s.edusubjectid,
         s.edusubjectname, s.teacherid, s.teachername, s.coursemanager, s.money, c.orderid, c.discount AS cart_discount,
         c.sellmoney, c.createtime AS cart_createtime, p.discount AS pay_discount, p.paymoney,
         p.createtime AS pay_createtime, c.dt, c.dn
  FROM dwd_course_shopping_cart c
  LEFT JOIN dwd_sale_course s ON s.courseid = c.courseid AND s.dt = c.dt AND s.dn = c.dn
  LEFT JOIN dwd_course_pay p ON p.orderid = c.orderid AND p.dt = c.dt AND p.dn = c.dn)

SELECT courseid, count(*) AS lines, count(pay_createtime) AS paid_lines,
       CAST(sum(sellmoney) AS DECIMAL(20,4)) AS sellmoney_total,
       CAST(sum(sellmoney) FILTER (WHERE pay_createtime IS NOT NULL) AS DECIMAL(20,4)) AS paid_sellmoney_total, dt, dn
FROM joined GROUP BY courseid, dt, dn
