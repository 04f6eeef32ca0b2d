-- One row for every value of both core tables, nulls included.
SELECT 'leads' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM leads) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'outreach_attempts', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM outreach_attempts) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
