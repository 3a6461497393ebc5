-- Latest revision per region and month, with the number of revisions.
SELECT state, period, estimate_id, openings, source, revised_at, revisions
FROM (
  SELECT *, row_number() OVER (PARTITION BY state, period ORDER BY revised_at DESC, estimate_id DESC) AS r,
         count(*) OVER (PARTITION BY state, period) AS revisions
  FROM opening_estimates
) WHERE r = 1
