-- Routes among the twelve regions with the most inter-regional traffic, with both ends' ranks.
-- inputs: flow_table
WITH moves AS (
  SELECT origin, destination, migrants FROM flow_table WHERE origin <> destination
), traffic AS (
  SELECT region, sum(migrants) AS traffic FROM (
    SELECT origin AS region, migrants FROM moves UNION ALL SELECT destination, migrants FROM moves
  ) GROUP BY region
), top AS (
  SELECT region, CAST(row_number() OVER (ORDER BY traffic DESC, region) AS INTEGER) AS rank FROM traffic
)
SELECT m.origin, m.destination, m.migrants, o.rank AS origin_rank, d.rank AS destination_rank
FROM moves m JOIN top o ON o.region = m.origin AND o.rank <= 12
             JOIN top d ON d.region = m.destination AND d.rank <= 12
