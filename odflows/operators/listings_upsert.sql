-- One row per listing id: its latest sighting's fields, with first and last page request times.
-- inputs: ingest_listings
WITH pages AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, requested_at FROM job_pages
), sighted AS (
  SELECT l.*, p.requested_at FROM ingest_listings l JOIN pages p USING (fetch_id) WHERE l.listing_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY requested_at DESC NULLS LAST, fetch_id DESC, pos DESC) AS r,
         min(requested_at) OVER (PARTITION BY listing_id) AS first_seen,
         max(requested_at) OVER (PARTITION BY listing_id) AS last_seen
  FROM sighted
)
SELECT listing_id, state, title, company, location, category, salary_min, salary_max, created, url, first_seen, last_seen
FROM ranked WHERE r = 1
