-- Province of every page message that is one JSON object.
WITH msgs AS (
  SELECT kafka_partition, kafka_offset, value FROM page_topic
  WHERE coalesce(json_valid(value), false) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'),
pages AS (
  SELECT kafka_partition, kafka_offset,
         coalesce(json_extract_string(value, '$.last_page_id'), '') AS last_page_id,
         coalesce(json_extract_string(value, '$.next_page_id'), '') AS next_page_id,
         json_extract_string(value, '$.page_id') AS page_text,
         json_extract_string(value, '$.ip') AS ip
  FROM msgs),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(page_text, '-?[0-9]+') THEN TRY_CAST(page_text AS BIGINT) END AS page_id FROM pages)
,
numbered AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})')
                  AND CAST(regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 1) AS BIGINT) <= 255
                  AND CAST(regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 2) AS BIGINT) <= 255
                  AND CAST(regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 3) AS BIGINT) <= 255
                  AND CAST(regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 4) AS BIGINT) <= 255
             THEN CAST(regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 1) AS BIGINT) * 16777216
                + CAST(regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 2) AS BIGINT) * 65536
                + CAST(regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 3) AS BIGINT) * 256
                + CAST(regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 4) AS BIGINT) END AS ipnum
  FROM typed),
located AS (
  SELECT n.kafka_partition, n.kafka_offset, n.ip,
         coalesce((SELECT split_part(r.region, '|', 3) FROM ip_ranges r WHERE n.ipnum BETWEEN r.start_ip AND r.end_ip), 'unknown') AS province
  FROM numbered n)
SELECT * FROM located
