-- The ingested listings as the written CSV files must read back: a null text field reads as ''.
-- inputs: ingest_listings
SELECT fetch_id, pos, crawl_id, coalesce(state, '') AS state, coalesce(listing_id, '') AS listing_id,
       coalesce(title, '') AS title, coalesce(company, '') AS company, coalesce(location, '') AS location,
       coalesce(category, '') AS category, salary_min, salary_max, coalesce(created, '') AS created,
       coalesce(url, '') AS url
FROM ingest_listings
