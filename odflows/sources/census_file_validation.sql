-- Per census file: normalised header, missing and repeated names, and its line counts.
-- inputs: census_scan, load_work_migration
WITH hdr AS (
  SELECT source_file, arg_min(line, line_id) AS header_line FROM census_lines WHERE line_no = 1 GROUP BY source_file
), hdr2 AS (
  SELECT source_file, list_transform(CASE WHEN strpos(header_line, '"') = 0 THEN string_split(header_line, ',') ELSE list_transform(
      regexp_extract_all(',' || header_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                ELSE f END) END,
           lambda x: replace(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), ' ', '_')) AS header
  FROM hdr
), files AS (
  SELECT source_file, count(*) FILTER (WHERE line_no <> 1 AND line <> '') AS data_lines FROM census_lines GROUP BY source_file
), repeated AS (
  SELECT source_file, list_sort(list(name)) AS duplicated FROM (
    SELECT source_file, name FROM (SELECT source_file, unnest(header) AS name FROM hdr2) GROUP BY ALL HAVING count(*) > 1
  ) GROUP BY source_file
), scanned AS (
  SELECT source_file, count(*) AS kept FROM census_scan GROUP BY source_file
), work AS (
  SELECT source_file, count(*) AS work_lines FROM load_work_migration GROUP BY source_file
), judged AS (
  SELECT f.source_file, h.header,
         list_filter(['persons', 'state_of_enumeration', 'state_of_last_residence'],
                     lambda n: NOT coalesce(list_contains(h.header, n), false)) AS missing,
         coalesce(r.duplicated, CAST([] AS VARCHAR[])) AS duplicated,
         coalesce(list_contains(h.header, 'reason_for_migration'), false) AS has_reason,
         f.data_lines, coalesce(s.kept, 0) AS kept, coalesce(w.work_lines, 0) AS work_lines
  FROM files f LEFT JOIN hdr2 h USING (source_file) LEFT JOIN repeated r USING (source_file)
       LEFT JOIN scanned s USING (source_file) LEFT JOIN work w USING (source_file)
)
SELECT source_file, header, missing, duplicated, len(missing) = 0 AND len(duplicated) = 0 AS accepted, has_reason,
       data_lines, data_lines - kept AS rejected_lines, work_lines
FROM judged
