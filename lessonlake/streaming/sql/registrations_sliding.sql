-- Registrations per platform in 60 s event-time windows sliding every 6 s.
WITH parts AS (
  SELECT kafka_partition, kafka_offset, string_split(regexp_replace(value, '\t+\z', ''), chr(9)) AS p
  FROM register_topic WHERE value IS NOT NULL),
events AS (
  SELECT CASE p[2] WHEN '1' THEN 'pc' WHEN '2' THEN 'APP' ELSE 'other' END AS platform,
         try_strptime(p[3], '%Y-%m-%d %H:%M:%S') AS t
  FROM parts WHERE len(p) = 3)
,
windows AS (
  SELECT platform, make_timestamp(CAST((floor(epoch(t) / 6) * 6 - 6 * k) * 1000000 AS BIGINT)) AS window_start
  FROM events, range(0, 10) r(k) WHERE t IS NOT NULL)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, platform, count(*) AS num
FROM windows GROUP BY window_start, platform
