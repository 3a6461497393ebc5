-- Total openings per region in each stored report, with the position of the region's first entry.
-- inputs: report_scan
SELECT report_id, c.state AS state, CAST(coalesce(sum(c.count), 0) AS BIGINT) AS total_openings,
       CAST(min(pos) - 1 AS INTEGER) AS first_pos
FROM (SELECT report_id, unnest(categories) AS c, generate_subscripts(categories, 1) AS pos FROM report_scan)
GROUP BY report_id, c.state
