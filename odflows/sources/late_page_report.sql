-- Pages, late pages and the longest delay per region and local (+05:30) request day.
WITH pages AS (
  SELECT DISTINCT fetch_id, state, requested_at, received_at FROM job_pages
), d AS (
  SELECT state,
         CAST((requested_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS DATE) AS day,
         CAST(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000.0) AS BIGINT) AS delay
  FROM pages
)
SELECT state, day, count(*) AS pages, count(*) FILTER (WHERE delay > 3600) AS late_pages,
       max(delay) AS max_delay_s
FROM d GROUP BY state, day
