-- Count of each (previous page, page, next page) transition.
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

SELECT last_page_id, page_id, next_page_id, count(*) AS num FROM typed WHERE page_id IS NOT NULL
GROUP BY last_page_id, page_id, next_page_id
