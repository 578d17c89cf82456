-- Funnel pages 1, 2, 3: visits, step rate and whole-percent text.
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
totals AS (SELECT page_id, count(*) AS n FROM typed WHERE page_id IN (1, 2, 3) GROUP BY page_id),
steps AS (SELECT CAST(page_id AS BIGINT) AS page_id FROM (VALUES (1), (2), (3)) s(page_id)),
filled AS (SELECT s.page_id, coalesce(t.n, 0) AS num FROM steps s LEFT JOIN totals t ON t.page_id = s.page_id),
stepped AS (SELECT page_id, num, lag(num) OVER (ORDER BY page_id) AS prev FROM filled),
rounded AS (
  SELECT *, (100 * num) // prev AS q, 100 * num - ((100 * num) // prev) * prev AS r FROM stepped WHERE prev > 0)
SELECT s.page_id, s.num,
       CASE WHEN s.page_id = 1 THEN CAST(1.0 AS DOUBLE) WHEN s.prev = 0 THEN CAST(0.0 AS DOUBLE) ELSE s.num / s.prev END AS rate,
       CASE WHEN s.page_id = 1 THEN '100%' WHEN s.prev = 0 THEN '0%'
            ELSE format('{:,}', CASE WHEN 2 * r.r > r.prev THEN r.q + 1 WHEN 2 * r.r = r.prev AND r.q % 2 = 1 THEN r.q + 1 ELSE r.q END) || '%' END AS jump_rate
FROM stepped s LEFT JOIN rounded r ON r.page_id = s.page_id
