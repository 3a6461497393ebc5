-- Listed regions without any landed request on a local (+05:30) day of the crawled span.
WITH days AS (
  SELECT state, CAST((requested_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS DATE) AS day FROM job_pages
), span AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM days
)
SELECT p.state, s.day
FROM provinces p, span s
WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.state = p.state AND d.day = s.day)
