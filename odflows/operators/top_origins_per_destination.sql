-- For each destination, its three largest other-region origins and their share of its inflow.
-- inputs: route_totals
WITH moves AS (
  SELECT destination, origin, migrants,
         row_number() OVER (PARTITION BY destination ORDER BY migrants DESC, origin) AS rank,
         sum(migrants) OVER (PARTITION BY destination) AS total
  FROM route_totals WHERE origin <> destination
)
SELECT destination, CAST(rank AS INTEGER) AS rank, origin, migrants,
       CASE WHEN total <> 0 THEN migrants / total END AS share
FROM moves WHERE rank <= 3
