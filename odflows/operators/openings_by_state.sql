-- Listings with a non-null title per region, over the kept pages.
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
), kept AS (
  SELECT j.* FROM judged j JOIN stops s USING (crawl_id)
  WHERE j.page <= 5 AND (s.stop IS NULL OR j.page < s.stop)
), items AS (
  SELECT k.fetch_id, k.crawl_id, k.state, CAST(r.i - 1 AS INTEGER) AS pos,
         json_extract(k.body, '$.results[' || (r.i - 1) || ']') AS e
  FROM kept k, LATERAL (SELECT unnest(range(1, k.n_results + 1)) AS i) r
), listings AS (
  SELECT fetch_id, pos, crawl_id, state,
    CASE WHEN json_type(e, '$.title') IS NULL THEN '' ELSE json_extract_string(e, '$.title') END AS title,
    CASE WHEN json_type(e, '$.category.label') IS NULL THEN 'Other'
         ELSE json_extract_string(e, '$.category.label') END AS category
  FROM items
)
SELECT state, count(title) AS job_openings FROM listings WHERE state IS NOT NULL GROUP BY state
