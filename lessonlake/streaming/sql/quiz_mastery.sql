-- Attempts, distinct questions, right answers and rates per learner, course and point.
WITH parts AS (
  SELECT string_split(regexp_replace(value, '\t+\z', ''), chr(9)) AS p FROM qz_log_topic WHERE value IS NOT NULL),
events AS (
  SELECT TRY_CAST(p[1] AS BIGINT) AS userid, TRY_CAST(p[2] AS BIGINT) AS courseid, TRY_CAST(p[3] AS BIGINT) AS pointid,
         TRY_CAST(p[4] AS BIGINT) AS questionid, p[5] AS istrue, p[6] AS event_time
  FROM parts
  WHERE len(p) = 6
    AND regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL)

SELECT userid, courseid, pointid, count(*) AS qz_sum, count(DISTINCT questionid) AS qz_count,
       count(*) FILTER (WHERE istrue = '1') AS qz_istrue,
       (count(*) FILTER (WHERE istrue = '1')) / count(*) AS correct_rate,
       count(DISTINCT questionid) / 30 * ((count(*) FILTER (WHERE istrue = '1')) / count(*)) AS mastery_rate,
       min(event_time) AS createtime, max(event_time) AS updatetime
FROM events GROUP BY userid, courseid, pointid
