-- Mean score and time per paper view on the latest paper-view dump day.
WITH
dwd_qz_member_paper_question AS (
WITH raw AS (SELECT value FROM quiz_answer_log),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.userid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.userid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.userid') AS BIGINT) END AS userid,
  CASE WHEN json_extract_string(value, '$.paperviewid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.paperviewid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.paperviewid') AS BIGINT) END AS paperviewid,
  CASE WHEN json_extract_string(value, '$.chapterid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterid') AS BIGINT) END AS chapterid,
  CASE WHEN json_extract_string(value, '$.sitecourseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.sitecourseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sitecourseid') AS BIGINT) END AS sitecourseid,
  CASE WHEN json_extract_string(value, '$.questionid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.questionid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.questionid') AS BIGINT) END AS questionid,
  CASE WHEN json_extract_string(value, '$.majorid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.majorid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.majorid') AS BIGINT) END AS majorid,
  json_extract_string(value, '$.useranswer') AS useranswer,
  json_extract_string(value, '$.istrue') AS istrue,
  json_extract_string(value, '$.lasttime') AS lasttime,
  json_extract_string(value, '$.opertype') AS opertype,
  CASE WHEN json_extract_string(value, '$.paperid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.paperid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.paperid') AS BIGINT) END AS paperid,
  CASE WHEN json_extract_string(value, '$.spendtime') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.spendtime'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.spendtime') AS BIGINT) END AS spendtime,
  TRY_CAST(json_extract_string(value, '$.score') AS DECIMAL(10,1)) AS score,
  CASE WHEN json_extract_string(value, '$.question_answer') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.question_answer'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.question_answer') AS BIGINT) END AS question_answer,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
dwd_qz_chapter AS (
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzChapter.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.chapterid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterid') AS BIGINT) END AS chapterid,
  CASE WHEN json_extract_string(value, '$.chapterlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterlistid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterlistid') AS BIGINT) END AS chapterlistid,
  json_extract_string(value, '$.chaptername') AS chaptername,
  json_extract_string(value, '$.sequence') AS sequence,
  json_extract_string(value, '$.showstatus') AS showstatus,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  CASE WHEN json_extract_string(value, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseid') AS BIGINT) END AS courseid,
  CASE WHEN json_extract_string(value, '$.chapternum') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapternum'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapternum') AS BIGINT) END AS chapternum,
  CASE WHEN json_extract_string(value, '$.outchapterid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.outchapterid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.outchapterid') AS BIGINT) END AS outchapterid,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
dwd_qz_chapter_list AS (
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzChapterList.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.chapterlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterlistid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterlistid') AS BIGINT) END AS chapterlistid,
  json_extract_string(value, '$.chapterlistname') AS chapterlistname,
  CASE WHEN json_extract_string(value, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseid') AS BIGINT) END AS courseid,
  CASE WHEN json_extract_string(value, '$.chapterallnum') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterallnum'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterallnum') AS BIGINT) END AS chapterallnum,
  json_extract_string(value, '$.sequence') AS sequence,
  json_extract_string(value, '$.status') AS status,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
dwd_qz_point AS (
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzPoint.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.pointid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.pointid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.pointid') AS BIGINT) END AS pointid,
  CASE WHEN json_extract_string(value, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseid') AS BIGINT) END AS courseid,
  json_extract_string(value, '$.pointname') AS pointname,
  json_extract_string(value, '$.pointyear') AS pointyear,
  json_extract_string(value, '$.chapter') AS chapter,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.status') AS status,
  json_extract_string(value, '$.modifystatus') AS modifystatus,
  CASE WHEN json_extract_string(value, '$.excisenum') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.excisenum'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.excisenum') AS BIGINT) END AS excisenum,
  CASE WHEN json_extract_string(value, '$.pointlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.pointlistid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.pointlistid') AS BIGINT) END AS pointlistid,
  CASE WHEN json_extract_string(value, '$.chapterid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterid') AS BIGINT) END AS chapterid,
  coalesce(json_extract_string(value, '$.sequece'), json_extract_string(value, '$.sequence')) AS sequence,
  json_extract_string(value, '$.pointdescribe') AS pointdescribe,
  json_extract_string(value, '$.pointlevel') AS pointlevel,
  json_extract_string(value, '$.typelist') AS typelist,
  TRY_CAST(json_extract_string(value, '$.score') AS DECIMAL(10,1)) AS score,
  json_extract_string(value, '$.thought') AS thought,
  json_extract_string(value, '$.remid') AS remid,
  json_extract_string(value, '$.pointnamelist') AS pointnamelist,
  json_extract_string(value, '$.typelistids') AS typelistids,
  json_extract_string(value, '$.pointlist') AS pointlist,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
dwd_qz_point_question AS (
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzPointQuestion.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.pointid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.pointid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.pointid') AS BIGINT) END AS pointid,
  CASE WHEN json_extract_string(value, '$.questionid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.questionid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.questionid') AS BIGINT) END AS questionid,
  CASE WHEN json_extract_string(value, '$.questype') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.questype'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.questype') AS BIGINT) END AS questype,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
dwd_qz_site_course AS (
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzSiteCourse.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.sitecourseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.sitecourseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sitecourseid') AS BIGINT) END AS sitecourseid,
  CASE WHEN json_extract_string(value, '$.siteid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.siteid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.siteid') AS BIGINT) END AS siteid,
  CASE WHEN json_extract_string(value, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseid') AS BIGINT) END AS courseid,
  json_extract_string(value, '$.sitecoursename') AS sitecoursename,
  json_extract_string(value, '$.coursechapter') AS coursechapter,
  json_extract_string(value, '$.sequence') AS sequence,
  json_extract_string(value, '$.status') AS status,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.helppaperstatus') AS helppaperstatus,
  json_extract_string(value, '$.servertype') AS servertype,
  CASE WHEN json_extract_string(value, '$.boardid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.boardid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.boardid') AS BIGINT) END AS boardid,
  json_extract_string(value, '$.showstatus') AS showstatus,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
dwd_qz_course AS (
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzCourse.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseid') AS BIGINT) END AS courseid,
  CASE WHEN json_extract_string(value, '$.majorid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.majorid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.majorid') AS BIGINT) END AS majorid,
  json_extract_string(value, '$.coursename') AS coursename,
  json_extract_string(value, '$.coursechapter') AS coursechapter,
  coalesce(json_extract_string(value, '$.sequnece'), json_extract_string(value, '$.sequence')) AS sequence,
  json_extract_string(value, '$.isadvc') AS isadvc,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.status') AS status,
  CASE WHEN json_extract_string(value, '$.chapterlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterlistid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterlistid') AS BIGINT) END AS chapterlistid,
  CASE WHEN json_extract_string(value, '$.pointlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.pointlistid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.pointlistid') AS BIGINT) END AS pointlistid,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
dwd_qz_course_edusubject AS (
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzCourseEduSubject.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.courseeduid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseeduid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseeduid') AS BIGINT) END AS courseeduid,
  CASE WHEN json_extract_string(value, '$.edusubjectid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.edusubjectid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.edusubjectid') AS BIGINT) END AS edusubjectid,
  CASE WHEN json_extract_string(value, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseid') AS BIGINT) END AS courseid,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  CASE WHEN json_extract_string(value, '$.majorid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.majorid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.majorid') AS BIGINT) END AS majorid,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
dwd_qz_major AS (
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzMajor.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.majorid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.majorid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.majorid') AS BIGINT) END AS majorid,
  CASE WHEN json_extract_string(value, '$.businessid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.businessid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.businessid') AS BIGINT) END AS businessid,
  CASE WHEN json_extract_string(value, '$.siteid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.siteid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.siteid') AS BIGINT) END AS siteid,
  json_extract_string(value, '$.majorname') AS majorname,
  json_extract_string(value, '$.shortname') AS shortname,
  json_extract_string(value, '$.status') AS status,
  json_extract_string(value, '$.sequence') AS sequence,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  coalesce(json_extract_string(value, '$.columm_sitetype'), json_extract_string(value, '$.column_sitetype')) AS columm_sitetype,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
dwd_qz_website AS (
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzWebsite.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.siteid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.siteid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.siteid') AS BIGINT) END AS siteid,
  json_extract_string(value, '$.sitename') AS sitename,
  json_extract_string(value, '$.domain') AS domain,
  json_extract_string(value, '$.sequence') AS sequence,
  json_extract_string(value, '$.multicastserver') AS multicastserver,
  json_extract_string(value, '$.templateserver') AS templateserver,
  json_extract_string(value, '$.status') AS status,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.multicastgateway') AS multicastgateway,
  json_extract_string(value, '$.multicastport') AS multicastport,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
dwd_qz_business AS (
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzBusiness.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.businessid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.businessid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.businessid') AS BIGINT) END AS businessid,
  json_extract_string(value, '$.businessname') AS businessname,
  json_extract_string(value, '$.sequence') AS sequence,
  json_extract_string(value, '$.status') AS status,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  CASE WHEN json_extract_string(value, '$.siteid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.siteid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.siteid') AS BIGINT) END AS siteid,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
dwd_qz_paper_view AS (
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
),
dwd_qz_center_paper AS (
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzCenterPaper.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.paperviewid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.paperviewid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.paperviewid') AS BIGINT) END AS paperviewid,
  CASE WHEN json_extract_string(value, '$.centerid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.centerid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.centerid') AS BIGINT) END AS centerid,
  json_extract_string(value, '$.openstatus') AS openstatus,
  json_extract_string(value, '$.sequence') AS sequence,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
dwd_qz_center AS (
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
),
dwd_qz_paper AS (
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzPaper.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.paperid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.paperid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.paperid') AS BIGINT) END AS paperid,
  CASE WHEN json_extract_string(value, '$.papercatid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.papercatid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.papercatid') AS BIGINT) END AS papercatid,
  CASE WHEN json_extract_string(value, '$.courseid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.courseid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.courseid') AS BIGINT) END AS courseid,
  json_extract_string(value, '$.paperyear') AS paperyear,
  json_extract_string(value, '$.chapter') AS chapter,
  json_extract_string(value, '$.suitnum') AS suitnum,
  json_extract_string(value, '$.papername') AS papername,
  json_extract_string(value, '$.status') AS status,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  TRY_CAST(json_extract_string(value, '$.totalscore') AS DECIMAL(10,1)) AS totalscore,
  CASE WHEN json_extract_string(value, '$.chapterid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterid') AS BIGINT) END AS chapterid,
  CASE WHEN json_extract_string(value, '$.chapterlistid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.chapterlistid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.chapterlistid') AS BIGINT) END AS chapterlistid,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
dwd_qz_question AS (
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzQuestion.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.questionid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.questionid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.questionid') AS BIGINT) END AS questionid,
  CASE WHEN json_extract_string(value, '$.parentid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.parentid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.parentid') AS BIGINT) END AS parentid,
  CASE WHEN json_extract_string(value, '$.questypeid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.questypeid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.questypeid') AS BIGINT) END AS questypeid,
  CASE WHEN json_extract_string(value, '$.quesviewtype') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.quesviewtype'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.quesviewtype') AS BIGINT) END AS quesviewtype,
  json_extract_string(value, '$.content') AS content,
  json_extract_string(value, '$.answer') AS answer,
  json_extract_string(value, '$.analysis') AS analysis,
  json_extract_string(value, '$.limitminute') AS limitminute,
  CASE WHEN json_extract_string(value, '$.score') IS NULL THEN CAST(0 AS DECIMAL(10,1)) ELSE TRY_CAST(json_extract_string(value, '$.score') AS DECIMAL(10,1)) END AS score,
  CASE WHEN json_extract_string(value, '$.splitscore') IS NULL THEN CAST(0 AS DECIMAL(10,1)) ELSE TRY_CAST(json_extract_string(value, '$.splitscore') AS DECIMAL(10,1)) END AS splitscore,
  json_extract_string(value, '$.status') AS status,
  CASE WHEN json_extract_string(value, '$.optnum') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.optnum'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.optnum') AS BIGINT) END AS optnum,
  json_extract_string(value, '$.lecture') AS lecture,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.modifystatus') AS modifystatus,
  json_extract_string(value, '$.attanswer') AS attanswer,
  json_extract_string(value, '$.questag') AS questag,
  json_extract_string(value, '$.vanalysisaddr') AS vanalysisaddr,
  json_extract_string(value, '$.difficulty') AS difficulty,
  json_extract_string(value, '$.quesskill') AS quesskill,
  json_extract_string(value, '$.vdeoaddr') AS vdeoaddr,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
dwd_qz_question_type AS (
WITH raw AS (SELECT value FROM dim_log WHERE log = 'QzQuestionType.log'),
good AS (SELECT value FROM raw WHERE json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT
  CASE WHEN json_extract_string(value, '$.quesviewtype') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.quesviewtype'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.quesviewtype') AS BIGINT) END AS quesviewtype,
  json_extract_string(value, '$.viewtypename') AS viewtypename,
  CASE WHEN json_extract_string(value, '$.questypeid') IS NULL THEN 0 WHEN regexp_full_match(json_extract_string(value, '$.questypeid'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.questypeid') AS BIGINT) END AS questypeid,
  json_extract_string(value, '$.description') AS description,
  json_extract_string(value, '$.status') AS status,
  json_extract_string(value, '$.creator') AS creator,
  json_extract_string(value, '$.createtime') AS createtime,
  json_extract_string(value, '$.papertypename') AS papertypename,
  json_extract_string(value, '$.sequence') AS sequence,
  json_extract_string(value, '$.remark') AS remark,
  json_extract_string(value, '$.splitscoretype') AS splitscoretype,
  json_extract_string(value, '$.dt') AS dt,
  json_extract_string(value, '$.dn') AS dn
FROM good
),
params AS (SELECT max(dt) AS dt FROM dwd_qz_paper_view),
chapter_dim AS (
  SELECT c.chapterid, c.chapterlistid, c.chaptername, c.sequence, c.showstatus, c.showstatus AS status,
         c.creator AS chapter_creator, c.createtime AS chapter_createtime, c.courseid AS chapter_courseid, c.chapternum,
         l.chapterallnum, c.outchapterid, l.chapterlistname, p.pointid, q.questionid, q.questype, p.pointname, p.pointyear,
         p.chapter, p.excisenum, p.pointlistid, p.pointdescribe, p.pointlevel, p.typelist, p.score AS point_score,
         p.thought, p.remid, p.pointnamelist, p.typelistids, p.pointlist, c.dt, c.dn
  FROM dwd_qz_chapter c
  JOIN dwd_qz_chapter_list l ON l.chapterlistid = c.chapterlistid AND l.dn = c.dn AND l.dt = c.dt
  JOIN dwd_qz_point p ON p.chapterid = c.chapterid AND p.dn = c.dn AND p.dt = c.dt
  JOIN dwd_qz_point_question q ON q.pointid = p.pointid AND q.dn = p.dn AND q.dt = p.dt
  WHERE c.dt = (SELECT dt FROM params)),
course_dim AS (
  SELECT s.sitecourseid, s.siteid, s.courseid, s.sitecoursename, s.coursechapter, s.sequence, s.status,
         s.creator AS sitecourse_creator, s.createtime AS sitecourse_createtime, s.helppaperstatus, s.servertype,
         s.boardid, s.showstatus, c.majorid, c.coursename, c.isadvc, c.chapterlistid, c.pointlistid, e.courseeduid,
         e.edusubjectid, s.dt, s.dn
  FROM dwd_qz_site_course s
  JOIN dwd_qz_course c ON c.courseid = s.courseid AND c.dn = s.dn AND c.dt = s.dt
  JOIN dwd_qz_course_edusubject e ON e.courseid = s.courseid AND e.dn = s.dn AND e.dt = s.dt
  WHERE s.dt = (SELECT dt FROM params)),
major_dim AS (
  SELECT m.majorid, m.businessid, m.siteid, m.majorname, m.shortname, m.status, m.sequence, m.creator AS major_creator,
         m.createtime AS major_createtime, b.businessname, w.sitename, w.domain, w.multicastserver, w.templateserver,
         w.multicastgateway, w.multicastport, m.dt, m.dn
  FROM dwd_qz_major m
  JOIN dwd_qz_website w ON w.siteid = m.siteid AND w.dn = m.dn AND w.dt = m.dt
  JOIN dwd_qz_business b ON b.businessid = m.businessid AND b.dn = m.dn AND b.dt = m.dt
  WHERE m.dt = (SELECT dt FROM params)),
paper_dim AS (
  SELECT v.paperviewid, v.paperid, v.paperviewname, v.paperparam, v.openstatus, v.explainurl, v.iscontest,
         v.contesttime, v.conteststarttime, v.contestendtime, v.contesttimelimit, v.dayiid, v.status,
         v.creator AS paper_view_creator, v.createtime AS paper_view_createtime, v.paperviewcatid, v.modifystatus,
         v.description, v.paperuse, v.paperdifficult, v.testreport, v.paperuseshow, cp.centerid, cp.sequence,
         ce.centername, ce.centeryear, ce.centertype, ce.provideuser, ce.centerviewtype, ce.stage, p.papercatid,
         p.courseid, p.paperyear, p.suitnum, p.papername, p.totalscore, p.chapterid, p.chapterlistid, v.dt, v.dn
  FROM (SELECT * FROM dwd_qz_paper_view WHERE dt = (SELECT dt FROM params)) v
  LEFT JOIN (SELECT * FROM dwd_qz_center_paper WHERE dt = (SELECT dt FROM params)) cp ON cp.paperviewid = v.paperviewid AND cp.dn = v.dn
  LEFT JOIN (SELECT * FROM dwd_qz_center WHERE dt = (SELECT dt FROM params)) ce ON ce.centerid = cp.centerid AND ce.dn = v.dn
  JOIN (SELECT * FROM dwd_qz_paper WHERE dt = (SELECT dt FROM params)) p ON p.paperid = v.paperid AND p.dn = v.dn),
question_dim AS (
  SELECT q.questionid, q.parentid, q.questypeid, q.quesviewtype, q.content, q.answer, q.analysis, q.limitminute, q.score,
         q.splitscore, q.status, q.optnum, q.lecture, q.creator, q.createtime, q.modifystatus, q.attanswer, q.questag,
         q.vanalysisaddr, q.difficulty, q.quesskill, q.vdeoaddr, t.viewtypename, t.papertypename, t.remark,
         t.splitscoretype, t.description, q.dt, q.dn
  FROM dwd_qz_question q
  JOIN dwd_qz_question_type t ON t.questypeid = q.questypeid AND t.dn = q.dn AND t.dt = q.dt
  WHERE q.dt = (SELECT dt FROM params))
,
detail AS (
  SELECT a.userid, a.paperviewid, pd.paperviewname, a.questionid, a.score, a.spendtime,
         a.question_answer AS user_question_answer, a.dt, a.dn, ch.chaptername, ch.pointname, co.sitecoursename,
         co.coursename, mj.majorname, mj.shortname, pd.papername
  FROM dwd_qz_member_paper_question a
  JOIN course_dim co ON co.sitecourseid = a.sitecourseid AND co.dn = a.dn
  JOIN chapter_dim ch ON ch.chapterid = a.chapterid AND ch.dn = a.dn
  JOIN major_dim mj ON mj.majorid = a.majorid AND mj.dn = a.dn
  JOIN paper_dim pd ON pd.paperviewid = a.paperviewid AND pd.dn = a.dn
  JOIN question_dim qd ON qd.questionid = a.questionid AND qd.dn = a.dn
  WHERE a.dt = (SELECT dt FROM params))

SELECT paperviewid, paperviewname,
  CASE WHEN count(score) > 0 THEN TRY_CAST(CAST((sign(sum(CAST(score * 10 AS HUGEINT))) * ((2 * 1 * abs(sum(CAST(score * 10 AS HUGEINT))) + count(score)) // (2 * count(score)))) AS DECIMAL(38,0)) * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(4,1)) END AS avgscore,
  CASE WHEN count(spendtime) > 0 THEN TRY_CAST(CAST((sign(sum(CAST(spendtime AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(spendtime AS HUGEINT))) + count(spendtime)) // (2 * count(spendtime)))) AS DECIMAL(38,0)) * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(10,1)) END AS avgspendtime,
  dt, dn
FROM detail GROUP BY paperviewid, paperviewname, dt, dn
