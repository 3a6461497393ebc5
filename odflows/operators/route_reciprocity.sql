-- Region pairs with work flows both ways, comparing the two directions.
-- inputs: route_totals
SELECT f.origin AS region_a, f.destination AS region_b, f.migrants AS ab, b.migrants AS ba,
       f.migrants + b.migrants AS gross, f.migrants - b.migrants AS net_ab,
       CASE WHEN greatest(f.migrants, b.migrants) = 0 THEN 1.0
            ELSE least(f.migrants, b.migrants) / greatest(f.migrants, b.migrants) END AS ratio
FROM route_totals f JOIN route_totals b ON b.origin = f.destination AND b.destination = f.origin
WHERE f.origin < f.destination
