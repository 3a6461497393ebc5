-- The ranked flow table, as the written CSV files must read back.
-- inputs: rank_routes
SELECT rank, origin, destination, migrants, dest_job_openings, origin_job_openings, migration_pressure, volume_category
FROM rank_routes
