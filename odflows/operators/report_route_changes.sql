-- Each route's migrants per stored report beside the latest earlier report that holds the route.
-- inputs: report_scan
WITH entries AS (
  SELECT report_id, generated_at, unnest(flows) AS f FROM report_scan
), routes AS (
  SELECT report_id, generated_at, f.origin AS origin, f.destination AS destination, sum(f.migrants) AS migrants
  FROM entries WHERE f.origin IS NOT NULL AND f.destination IS NOT NULL
  GROUP BY report_id, generated_at, f.origin, f.destination
)
SELECT report_id, origin, destination, migrants,
       lag(report_id) OVER w AS prev_report_id, lag(migrants) OVER w AS prev_migrants,
       migrants - lag(migrants) OVER w AS change
FROM routes
WINDOW w AS (PARTITION BY origin, destination ORDER BY generated_at NULLS FIRST, report_id)
