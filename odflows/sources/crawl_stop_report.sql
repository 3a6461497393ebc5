-- Per crawl: pages landed and kept, listings kept, and where and why paging stopped.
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
), ordered AS (
  SELECT *, CASE reason WHEN 'request_error' THEN 1 WHEN 'http_error' THEN 2 WHEN 'unparsable' THEN 3
                        WHEN 'no_results' THEN 4 WHEN 'empty' THEN 5 END AS reason_order
  FROM marked
)
SELECT crawl_id, min(state) AS state, min(requested_at) AS started_at, count(*) AS landed,
       count(*) FILTER (WHERE kept) AS kept,
       CAST(coalesce(sum(n_results) FILTER (WHERE kept), 0) AS BIGINT) AS kept_listings,
       CAST(any_value(stop) AS INTEGER) AS stop_page,
       CASE WHEN any_value(stop) IS NULL THEN NULL
            WHEN count(*) FILTER (WHERE page = stop AND reason IS NOT NULL) = 0 THEN 'missing'
            ELSE arg_min(reason, reason_order) FILTER (WHERE page = stop AND reason IS NOT NULL) END AS stop_reason
FROM ordered GROUP BY crawl_id
