-- Routes of every volume tier with at least zero migrants (the default filter).
-- inputs: flow_table
SELECT origin, destination, migrants, dest_job_openings, origin_job_openings, migration_pressure, volume_category
FROM flow_table
WHERE volume_category IN ('high', 'medium', 'low') AND migrants >= 0
