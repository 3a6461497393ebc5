"""Sources and sinks: landed tables, census files, API pages, reports, and writers."""
