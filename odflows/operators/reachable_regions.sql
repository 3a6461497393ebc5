-- Regions reachable from each region over routes of at least 100,000 work migrants, with the fewest hops.
-- inputs: route_totals
WITH RECURSIVE edges AS (
  SELECT DISTINCT origin, destination FROM route_totals WHERE origin <> destination AND migrants >= 100000
), walk(source, target, hops) AS (
  SELECT origin, destination, 1 FROM edges
  UNION
  SELECT w.source, e.destination, w.hops + 1 FROM walk w JOIN edges e ON e.origin = w.target
  WHERE w.hops < (SELECT count(*) FROM (SELECT origin FROM edges UNION SELECT destination FROM edges))
)
SELECT source, target, CAST(min(hops) AS INTEGER) AS hops FROM walk WHERE source <> target GROUP BY source, target
