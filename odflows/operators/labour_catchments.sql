-- Labour-market areas: each region follows its main work destination if that takes in more people, up to a centre.
-- inputs: route_totals
WITH RECURSIVE edges AS (
  SELECT * FROM route_totals WHERE migrants > 0 AND origin <> destination
), sized AS (
  SELECT state, coalesce((SELECT sum(migrants) FROM edges WHERE destination = state), 0.0) AS inflow
  FROM (SELECT origin AS state FROM edges UNION SELECT destination FROM edges)
), main AS (
  SELECT origin, destination FROM edges QUALIFY row_number() OVER (PARTITION BY origin ORDER BY migrants DESC, destination) = 1
), follow AS (
  SELECT s.state, s.inflow,
         CASE WHEN t.inflow > s.inflow OR (t.inflow = s.inflow AND t.state < s.state) THEN t.state END AS follows
  FROM sized s LEFT JOIN main m ON m.origin = s.state LEFT JOIN sized t ON t.state = m.destination
), walk(state, reached, hops) AS (
  SELECT state, state, 0 FROM follow
  UNION ALL
  SELECT w.state, f.follows, w.hops + 1 FROM walk w JOIN follow f ON f.state = w.reached WHERE f.follows IS NOT NULL
)
SELECT f.state, f.inflow, f.follows, w.reached AS centre, w.hops
FROM follow f JOIN walk w ON w.state = f.state JOIN follow c ON c.state = w.reached AND c.follows IS NULL
