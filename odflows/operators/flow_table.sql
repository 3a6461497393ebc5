-- Flagship: work-migration routes joined to openings at both ends, with pressure and volume tier.
WITH hdr AS (
  SELECT source_file, arg_min(line, line_id) AS header_line FROM census_lines WHERE line_no = 1 GROUP BY source_file
), hdr2 AS (
  SELECT source_file, list_transform(CASE WHEN strpos(header_line, '"') = 0 THEN string_split(header_line, ',') ELSE list_transform(
      regexp_extract_all(',' || header_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                ELSE f END) END,
           lambda x: replace(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), ' ', '_')) AS header
  FROM hdr
), hdr3 AS (
  SELECT source_file, header, len(header) AS width,
         list_contains(header, 'state_of_last_residence') AND list_contains(header, 'state_of_enumeration')
           AND list_contains(header, 'persons') AND len(list_distinct(header)) = len(header) AS accepted,
         list_contains(header, 'reason_for_migration') AS has_reason,
         coalesce(list_position(header, 'state_of_last_residence'), 0) AS at_origin,
         coalesce(list_position(header, 'state_of_enumeration'), 0) AS at_destination,
         coalesce(list_position(header, 'reason_for_migration'), 0) AS at_reason,
         coalesce(list_position(header, 'persons'), 0) AS at_persons,
         coalesce(list_position(header, 'males'), 0) AS at_males,
         coalesce(list_position(header, 'females'), 0) AS at_females
  FROM hdr2
), split_lines AS (
  SELECT l.line_id, l.source_file, l.line_no, l.line, coalesce(h.accepted, false) AS accepted,
         coalesce(h.has_reason, false) AS has_reason, h.width, h.at_origin, h.at_destination, h.at_reason,
         h.at_persons, h.at_males, h.at_females, CASE WHEN strpos(l.line, '"') = 0 THEN string_split(l.line, ',') ELSE list_transform(
      regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                ELSE f END) END AS fields
  FROM census_lines l LEFT JOIN hdr3 h USING (source_file)
  WHERE l.line_no <> 1 AND l.line <> ''
), texts AS (
  SELECT *, CASE WHEN at_origin > 0 AND fields[at_origin] NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN fields[at_origin] END AS origin, CASE WHEN at_destination > 0 AND fields[at_destination] NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN fields[at_destination] END AS destination, CASE WHEN at_reason > 0 AND fields[at_reason] NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN fields[at_reason] END AS reason,
         CASE WHEN at_persons > 0 AND fields[at_persons] NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN fields[at_persons] END AS persons_t, CASE WHEN at_males > 0 AND fields[at_males] NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN fields[at_males] END AS males_t, CASE WHEN at_females > 0 AND fields[at_females] NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN fields[at_females] END AS females_t
  FROM split_lines
), cells AS (
  SELECT *,
    CASE WHEN NOT accepted THEN 'file_rejected'
         WHEN len(fields) <> width THEN 'field_count'
         WHEN NOT ((persons_t IS NULL OR regexp_full_match(persons_t, '[+-]?[0-9]+(\.[0-9]+)?'))
               AND (males_t IS NULL OR regexp_full_match(males_t, '[+-]?[0-9]+(\.[0-9]+)?'))
               AND (females_t IS NULL OR regexp_full_match(females_t, '[+-]?[0-9]+(\.[0-9]+)?')))
           THEN 'not_numeric' END AS status,
    TRY_CAST(persons_t AS DOUBLE) AS persons, TRY_CAST(males_t AS DOUBLE) AS males,
    TRY_CAST(females_t AS DOUBLE) AS females
  FROM texts
), work AS (
  SELECT * FROM cells WHERE status IS NULL
    AND (NOT has_reason OR lower(reason) IN ('work/employment', 'business', 'employment', 'work'))
), routes AS (
  SELECT origin, destination, coalesce(sum(persons), 0.0) AS migrants FROM work
  WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY origin, destination
), pages AS (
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
), openings AS (
  SELECT state, count(title) AS job_openings FROM listings WHERE state IS NOT NULL GROUP BY state
), joined AS (
  SELECT r.origin, r.destination, r.migrants, coalesce(d.job_openings, 0) AS dest_job_openings,
         coalesce(o.job_openings, 0) AS origin_job_openings
  FROM routes r LEFT JOIN openings d ON d.state = r.destination LEFT JOIN openings o ON o.state = r.origin
)
SELECT origin, destination, migrants, dest_job_openings, origin_job_openings,
       round_even(migrants / (dest_job_openings + 1) * 100, 0) / 100 AS migration_pressure,
       CASE WHEN migrants >= 1000000 THEN 'high' WHEN migrants >= 300000 THEN 'medium' ELSE 'low' END AS volume_category
FROM joined
