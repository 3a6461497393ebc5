-- The ten routes carrying the most work migrants.
-- inputs: rank_routes
SELECT * FROM rank_routes WHERE rank <= 10
