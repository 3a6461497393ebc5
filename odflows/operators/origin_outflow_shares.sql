-- Each destination's share of an origin's outgoing work migrants.
-- inputs: route_totals
SELECT origin, destination, migrants,
       CASE WHEN sum(migrants) OVER (PARTITION BY origin) <> 0
            THEN migrants / sum(migrants) OVER (PARTITION BY origin) END AS share
FROM route_totals WHERE origin <> destination
