-- Topic messages the stream jobs reject, with the reason.
WITH reg AS (
  SELECT kafka_partition, kafka_offset, value, string_split(regexp_replace(value, '\t+\z', ''), chr(9)) AS p FROM register_topic),
qz AS (
  SELECT kafka_partition, kafka_offset, value, string_split(regexp_replace(value, '\t+\z', ''), chr(9)) AS p FROM qz_log_topic),
pg AS (
  SELECT kafka_partition, kafka_offset, value,
         coalesce(json_valid(value), false) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT' AS is_obj
  FROM page_topic)
SELECT 'register_topic' AS topic, kafka_partition, kafka_offset, value, 'field_count' AS reason
FROM reg WHERE value IS NULL OR len(p) <> 3
UNION ALL
SELECT * FROM (
  SELECT 'qz_log_topic' AS topic, kafka_partition, kafka_offset, value,
         CASE WHEN value IS NULL OR len(p) <> 6 THEN 'field_count'
              WHEN NOT (coalesce(regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL, false)
                    AND coalesce(regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL, false)
                    AND coalesce(regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL, false)
                    AND coalesce(regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL, false))
              THEN 'bad_number' END AS reason
  FROM qz) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT 'page_topic' AS topic, kafka_partition, kafka_offset, value,
         CASE WHEN NOT is_obj THEN 'bad_json'
              WHEN NOT coalesce(regexp_full_match(json_extract_string(value, '$.page_id'), '-?[0-9]+')
                                AND TRY_CAST(json_extract_string(value, '$.page_id') AS BIGINT) IS NOT NULL, false)
              THEN 'bad_page_id' END AS reason
  FROM pg) WHERE reason IS NOT NULL
