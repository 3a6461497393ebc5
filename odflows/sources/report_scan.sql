-- Stored reports: summary fields with defaults and their ordered route and region-category lists.
WITH docs AS (
  SELECT report_id, generated_at, doc FROM report_docs
  WHERE coalesce(json_valid(doc), false) AND json_type(doc) = 'OBJECT'
)
SELECT report_id, generated_at,
  CASE WHEN json_type(doc, '$.summary.total_job_openings') IS NULL THEN 0
       ELSE TRY_CAST(json_extract(doc, '$.summary.total_job_openings') AS BIGINT) END AS total_job_openings,
  CASE WHEN json_type(doc, '$.summary.total_migration_routes') IS NULL THEN 0
       ELSE TRY_CAST(json_extract(doc, '$.summary.total_migration_routes') AS BIGINT) END AS total_migration_routes,
  CASE WHEN json_type(doc, '$.summary.total_migrants') IS NULL THEN 0
       ELSE TRY_CAST(json_extract(doc, '$.summary.total_migrants') AS BIGINT) END AS total_migrants,
  CASE WHEN json_type(doc, '$.summary.states_covered') IS NULL THEN 0
       ELSE TRY_CAST(json_extract(doc, '$.summary.states_covered') AS BIGINT) END AS states_covered,
  CASE WHEN json_type(doc, '$.migration_flows') = 'ARRAY' THEN list_transform(
    CAST(json_extract(doc, '$.migration_flows') AS JSON[]), lambda x: {
      'origin': json_extract_string(x, '$.origin'),
      'destination': json_extract_string(x, '$.destination'),
      'migrants': TRY_CAST(json_extract(x, '$.migrants') AS DOUBLE),
      'dest_job_openings': TRY_CAST(json_extract(x, '$.dest_job_openings') AS BIGINT),
      'origin_job_openings': TRY_CAST(json_extract(x, '$.origin_job_openings') AS BIGINT),
      'migration_pressure': TRY_CAST(json_extract(x, '$.migration_pressure') AS DOUBLE),
      'volume_category': json_extract_string(x, '$.volume_category')})
  ELSE [] END AS flows,
  CASE WHEN json_type(doc, '$.job_openings_by_state') = 'ARRAY' THEN list_transform(
    CAST(json_extract(doc, '$.job_openings_by_state') AS JSON[]), lambda x: {
      'state': CASE WHEN json_type(x, '$.state') IS NULL THEN '' ELSE json_extract_string(x, '$.state') END,
      'category': json_extract_string(x, '$.category'),
      'count': CASE WHEN json_type(x, '$.count') IS NULL THEN 0 ELSE TRY_CAST(json_extract(x, '$.count') AS BIGINT) END})
  ELSE [] END AS categories
FROM docs
