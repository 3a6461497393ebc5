-- Openings per region over every category, with each region's share of the total.
-- inputs: openings_by_state_category
SELECT state, CAST(sum(count) AS BIGINT) AS openings,
       CAST(sum(count) AS DOUBLE) / sum(sum(count)) OVER () AS share
FROM openings_by_state_category GROUP BY state
