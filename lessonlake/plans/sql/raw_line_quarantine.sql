-- Raw log lines that are not one JSON object, counted per source and line.
WITH lines AS (
  SELECT 'member_log' AS source, value FROM member_log
  UNION ALL SELECT 'member_regtype_log' AS source, value FROM member_regtype_log
  UNION ALL SELECT 'member_paymoney_log' AS source, value FROM member_paymoney_log
  UNION ALL SELECT 'quiz_answer_log' AS source, value FROM quiz_answer_log
  UNION ALL SELECT 'course_cart_log' AS source, value FROM course_cart_log
  UNION ALL SELECT 'course_pay_log' AS source, value FROM course_pay_log
  UNION ALL SELECT log AS source, value FROM dim_log)
SELECT source, value, count(*) AS n FROM lines
WHERE NOT (coalesce(json_valid(value), false) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
GROUP BY source, value
