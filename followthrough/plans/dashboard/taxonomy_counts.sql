-- uses: outreach_ledger
WITH labels AS (
    SELECT unnest(['current_stage', 'critical_exception', 'lifecycle_status_should_be']) AS layer,
           unnest([current_stage, critical_exception, lifecycle_status_should_be]) AS label
    FROM outreach_ledger
), flags AS (
    SELECT count(nullif(COLUMNS('^flag_.*'), false)) FROM outreach_ledger
)
SELECT layer, label, count(*) AS leads FROM labels GROUP BY layer, label
UNION ALL
SELECT 'flag', label, leads FROM (UNPIVOT flags ON COLUMNS(*) INTO NAME label VALUE leads)
