-- uses: outreach_ledger, attempt_detail, exception_queue
WITH chosen AS (
    SELECT 'abandoned' AS selection, * FROM outreach_ledger WHERE primary_outcome = '3. Abandoned'
    UNION ALL
    SELECT 'partners', * FROM outreach_ledger WHERE source IN ('Brindlehatch', 'Tavnor Leads')
    UNION ALL
    SELECT 'search', * FROM outreach_ledger WHERE lead_id IN ('L-9642', 'L-9733')
    UNION ALL
    SELECT 'overdue', * FROM outreach_ledger
    WHERE next_action_status = 'Overdue 24h+' AND sms_consent = 'Yes' AND strftime(received_date, '%Y-%m') = '2026-01'
), scores AS (
    SELECT selection, source, grouping(source) = 1 AS is_overall, count(lead_id) AS leads,
           avg(handling_success::INT) AS handling_success_rate,
           avg((outcome_group = 'Process failure')::INT) AS process_failure_rate,
           avg((sla_status = 'Met')::INT) AS sla_attainment,
           avg(cadence_complete::INT) FILTER (cadence_eligible) AS cadence_completion,
           avg((primary_outcome = '5. Connected')::INT) AS connect_rate,
           count(*) FILTER (is_critical_exception) AS critical_exceptions
    FROM (SELECT unnest(['abandoned', 'partners', 'search', 'overdue']) AS selection) LEFT JOIN chosen USING (selection)
    GROUP BY GROUPING SETS ((selection), (selection, source))
), figures AS (
    FROM (SELECT selection, source, is_overall, leads > 0 AS has_leads,
                 COLUMNS(* EXCLUDE (selection, source, is_overall))::DOUBLE FROM scores)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (selection, source, is_overall, has_leads))))
), statuses(measure, status) AS (
    VALUES ('leads', NULL), ('complete', 'Complete'), ('not_yet_due', 'Not yet due'), ('overdue', 'Overdue'),
           ('overdue_1h', 'Overdue 1h+'), ('overdue_24h', 'Overdue 24h+')
), outcomes AS (
    SELECT selection, primary_outcome, count(*) AS leads, count(*) / sum(count(*)) OVER (PARTITION BY selection) AS share
    FROM chosen
    GROUP BY selection, primary_outcome
)
SELECT selection, 'kpi_summary' AS chart, measure AS row_key, 'value' AS measure, value
FROM figures WHERE is_overall AND figures.measure <> 'leads'
UNION ALL
SELECT selection, 'partner_scorecard', source, measure, value FROM figures WHERE has_leads AND NOT is_overall
UNION ALL
SELECT selection, 'outcome_distribution', primary_outcome, unnest(['leads', 'share']), unnest([leads, share])
FROM outcomes
UNION ALL
SELECT selection, 'stage_by_action_status', current_stage, measure,
       count(*) FILTER (next_action_status = coalesce(status, next_action_status))
FROM chosen, statuses GROUP BY selection, current_stage, measure
UNION ALL
SELECT selection, 'exception_queue', lead_id, 'queue_position', queue_position
FROM chosen JOIN exception_queue USING (lead_id)
UNION ALL
SELECT selection, 'sorted_ledger_view', lead_id, 'sort_position',
       row_number() OVER (PARTITION BY selection ORDER BY sla_status, source, lead_id)
FROM chosen
UNION ALL
SELECT selection, 'attempt_detail', attempt_id, 'attempt_number', attempt_number
FROM chosen JOIN attempt_detail USING (lead_id)
