-- Per destination: inflow from other regions, its openings and migrants per opening, ranked.
-- inputs: route_totals, openings_by_state
WITH inflow AS (
  SELECT destination, coalesce(sum(CASE WHEN origin <> destination THEN migrants END), 0.0) AS inflow
  FROM route_totals GROUP BY destination
), joined AS (
  SELECT i.destination, i.inflow, coalesce(o.job_openings, 0) AS job_openings
  FROM inflow i LEFT JOIN openings_by_state o ON o.state = i.destination
), pressured AS (
  SELECT *, round_even(inflow / (job_openings + 1) * 100, 0) / 100 AS pressure FROM joined
)
SELECT destination, inflow, job_openings, pressure,
       CAST(row_number() OVER (ORDER BY pressure DESC, destination) AS INTEGER) AS rank
FROM pressured
