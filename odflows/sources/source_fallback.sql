-- With the census source present, its work-migration rows tagged as census rows.
-- inputs: load_work_migration
SELECT 'census' AS source, source_file, line_no, origin, destination, reason, persons, males, females
FROM load_work_migration
