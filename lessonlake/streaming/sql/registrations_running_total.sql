-- All-time registrations per platform.
WITH parts AS (
  SELECT kafka_partition, kafka_offset, string_split(regexp_replace(value, '\t+\z', ''), chr(9)) AS p
  FROM register_topic WHERE value IS NOT NULL),
events AS (
  SELECT CASE p[2] WHEN '1' THEN 'pc' WHEN '2' THEN 'APP' ELSE 'other' END AS platform,
         try_strptime(p[3], '%Y-%m-%d %H:%M:%S') AS t
  FROM parts WHERE len(p) = 3)

SELECT platform, count(*) AS num FROM events GROUP BY platform
