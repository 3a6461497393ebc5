-- Trailing seven-day openings per region over the days that have rows.
-- inputs: daily_openings_by_state
SELECT d.state, d.day, CAST(sum(p.openings) AS BIGINT) AS openings_7d, CAST(count(*) AS INTEGER) AS days_present
FROM daily_openings_by_state d
JOIN daily_openings_by_state p ON p.state = d.state AND p.day BETWEEN d.day - 6 AND d.day
GROUP BY d.state, d.day
