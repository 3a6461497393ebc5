-- Every route of the flow table with its 1-based position by migrants.
-- inputs: flow_table
SELECT row_number() OVER (ORDER BY migrants DESC, origin, destination) AS rank,
       origin, destination, migrants, dest_job_openings, origin_job_openings, migration_pressure, volume_category
FROM flow_table
