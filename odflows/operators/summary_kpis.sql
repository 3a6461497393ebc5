-- The run's headline figures: listing rows, route rows, total work migrants and destinations covered.
-- inputs: flow_table, ingest_listings
SELECT (SELECT count(*) FROM ingest_listings) AS total_job_openings,
       (SELECT count(*) FROM flow_table) AS total_migration_routes,
       CAST(trunc(coalesce((SELECT sum(migrants) FROM flow_table), 0.0)) AS BIGINT) AS total_migrants,
       (SELECT count(DISTINCT destination) FROM flow_table) AS states_covered
