-- Per region key: work migrants arriving, leaving and moving within it.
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
), parts AS (
  SELECT destination AS state, CASE WHEN origin <> destination THEN migrants END AS inflow,
         NULL::DOUBLE AS outflow, CASE WHEN origin = destination THEN migrants END AS within FROM routes
  UNION ALL
  SELECT origin, NULL, CASE WHEN origin <> destination THEN migrants END, NULL FROM routes
)
SELECT state, coalesce(sum(inflow), 0.0) AS inflow, coalesce(sum(outflow), 0.0) AS outflow,
       coalesce(sum(within), 0.0) AS within, coalesce(sum(inflow), 0.0) - coalesce(sum(outflow), 0.0) AS net
FROM parts GROUP BY state
