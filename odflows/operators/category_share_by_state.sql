-- Each category's share of its region's listings.
WITH pages AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, crawl_id, state, page, status, requested_at, received_at, body
  FROM job_pages
), judged AS (
  SELECT *,
    CASE WHEN status IS NULL THEN 'request_error'
         WHEN status < 200 OR status > 299 THEN 'http_error'
         WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'unparsable'
         WHEN json_type(body, '$.results') IS NULL OR json_type(body, '$.results') <> 'ARRAY' THEN 'no_results'
         WHEN json_array_length(body, '$.results') = 0 THEN 'empty' END AS reason,
    coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
      AS has_results,
    CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
              AND json_type(body, '$.results') = 'ARRAY'
         THEN CAST(json_array_length(body, '$.results') AS INTEGER) END AS n_results
  FROM pages
), stops AS (
  SELECT c.crawl_id,
         least(min(j.page) FILTER (WHERE j.reason IS NOT NULL),
               (SELECT min(p) FROM generate_series(1, 5) g(p)
                WHERE NOT EXISTS (SELECT 1 FROM judged k WHERE k.crawl_id = c.crawl_id AND k.page = p))) AS stop
  FROM (SELECT DISTINCT crawl_id FROM judged) c LEFT JOIN judged j ON j.crawl_id = c.crawl_id
  GROUP BY c.crawl_id
), marked AS (
  SELECT j.*, s.stop, (j.page <= 5 AND (s.stop IS NULL OR j.page < s.stop)) AS kept
  FROM judged j JOIN stops s USING (crawl_id)
), arrays AS (
  SELECT fetch_id, crawl_id, state, requested_at, json_extract(body, '$.results[*]') AS r FROM marked WHERE kept
), items AS (
  SELECT fetch_id, crawl_id, state, requested_at, unnest(r) AS e, CAST(generate_subscripts(r, 1) - 1 AS INTEGER) AS pos
  FROM arrays
), listings AS (
  SELECT fetch_id, pos, crawl_id, state, requested_at,
    json_extract_string(e, '$.id') AS listing_id,
    CASE WHEN json_type(e, '$.title') IS NULL THEN '' ELSE json_extract_string(e, '$.title') END AS title,
    CASE WHEN json_type(e, '$.company.display_name') IS NULL THEN ''
         ELSE json_extract_string(e, '$.company.display_name') END AS company,
    CASE WHEN json_type(e, '$.location.display_name') IS NULL THEN ''
         ELSE json_extract_string(e, '$.location.display_name') END AS location,
    CASE WHEN json_type(e, '$.category.label') IS NULL THEN 'Other'
         ELSE json_extract_string(e, '$.category.label') END AS category,
    CASE WHEN json_type(e, '$.salary_min') IS NULL THEN 0.0
         WHEN json_type(e, '$.salary_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.salary_min') AS DOUBLE)
         WHEN json_type(e, '$.salary_min') = 'VARCHAR' THEN TRY_CAST(json_extract_string(e, '$.salary_min') AS DOUBLE)
         END AS salary_min,
    CASE WHEN json_type(e, '$.salary_max') IS NULL THEN 0.0
         WHEN json_type(e, '$.salary_max') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.salary_max') AS DOUBLE)
         WHEN json_type(e, '$.salary_max') = 'VARCHAR' THEN TRY_CAST(json_extract_string(e, '$.salary_max') AS DOUBLE)
         END AS salary_max,
    CASE WHEN json_type(e, '$.created') IS NULL THEN '' ELSE json_extract_string(e, '$.created') END AS created,
    CASE WHEN json_type(e, '$.redirect_url') IS NULL THEN '' ELSE json_extract_string(e, '$.redirect_url') END AS url
  FROM items
), counts AS (
  SELECT state, category, count(*) AS count FROM listings WHERE state IS NOT NULL AND category IS NOT NULL
  GROUP BY state, category
)
SELECT state, category, count, count / sum(count) OVER (PARTITION BY state) AS share FROM counts
