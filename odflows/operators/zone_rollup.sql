-- Openings and work migration per zone of the region list; keys outside it form the null zone.
-- inputs: route_totals, openings_by_state
WITH zoned AS (
  SELECT r.migrants, oz.zone AS oz, dz.zone AS dz
  FROM route_totals r LEFT JOIN provinces oz ON oz.state = r.origin LEFT JOIN provinces dz ON dz.state = r.destination
), parts AS (
  SELECT oz AS zone, CASE WHEN oz IS NOT DISTINCT FROM dz THEN migrants END AS internal,
         CAST(NULL AS DOUBLE) AS inflow, CASE WHEN oz IS DISTINCT FROM dz THEN migrants END AS outflow FROM zoned
  UNION ALL
  SELECT dz, NULL, CASE WHEN oz IS DISTINCT FROM dz THEN migrants END, NULL FROM zoned
), flow AS (
  SELECT zone, sum(internal) AS internal, sum(inflow) AS inflow, sum(outflow) AS outflow FROM parts GROUP BY zone
), jobs AS (
  SELECT p.zone, sum(o.job_openings) AS openings
  FROM openings_by_state o LEFT JOIN provinces p ON p.state = o.state GROUP BY p.zone
), zones AS (
  SELECT zone FROM provinces UNION SELECT zone FROM flow UNION SELECT zone FROM jobs
)
SELECT z.zone, CAST(coalesce(j.openings, 0) AS BIGINT) AS openings, coalesce(f.internal, 0.0) AS internal,
       coalesce(f.inflow, 0.0) AS inflow, coalesce(f.outflow, 0.0) AS outflow
FROM zones z LEFT JOIN jobs j ON j.zone IS NOT DISTINCT FROM z.zone
             LEFT JOIN flow f ON f.zone IS NOT DISTINCT FROM z.zone
