-- Each region's latest monthly estimate beside the titled listings observed in that month.
-- inputs: latest_estimates, daily_openings_by_state
WITH observed AS (
  SELECT state, strftime(day, '%Y-%m') AS period, sum(openings) AS observed FROM daily_openings_by_state GROUP BY 1, 2
), estimated AS (
  SELECT state, period, openings AS estimate FROM latest_estimates
), keys AS (
  SELECT state, period FROM observed UNION SELECT state, period FROM estimated
)
SELECT k.state, k.period, CAST(e.estimate AS BIGINT) AS estimate, CAST(coalesce(o.observed, 0) AS BIGINT) AS observed,
       CASE WHEN e.estimate > 0 THEN coalesce(o.observed, 0) / e.estimate END AS ratio
FROM keys k
LEFT JOIN estimated e ON e.state IS NOT DISTINCT FROM k.state AND e.period IS NOT DISTINCT FROM k.period
LEFT JOIN observed o ON o.state IS NOT DISTINCT FROM k.state AND o.period IS NOT DISTINCT FROM k.period
