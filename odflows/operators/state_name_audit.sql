-- Region keys of migration, listings and estimates missing from the region list, with a likely match.
-- inputs: load_work_migration, ingest_listings
WITH keyed AS (
  SELECT 'census' AS source, 'origin' AS role, origin AS key FROM load_work_migration
  UNION ALL SELECT 'census', 'destination', destination FROM load_work_migration
  UNION ALL SELECT 'listings', 'state', state FROM ingest_listings
  UNION ALL SELECT 'estimates', 'state', state FROM opening_estimates
), counts AS (
  SELECT source, role, key, count(*) AS rows FROM keyed WHERE key IS NOT NULL GROUP BY source, role, key
), folded AS (
  SELECT nfc_normalize(lower(regexp_replace(state, '^\s+|\s+$', '', 'g'))) AS fold, min(state) AS near_match
  FROM provinces GROUP BY 1
)
SELECT c.source, c.role, c.key, c.rows, f.near_match
FROM counts c LEFT JOIN folded f ON f.fold = nfc_normalize(lower(regexp_replace(c.key, '^\s+|\s+$', '', 'g')))
WHERE NOT EXISTS (SELECT 1 FROM provinces p WHERE p.state = c.key)
