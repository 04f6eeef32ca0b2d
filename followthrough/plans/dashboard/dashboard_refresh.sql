-- uses: log_clock, outreach_ledger, attempt_detail, kpi_summary, outcome_distribution
-- uses: stage_by_action_status, exception_queue, partner_scorecard
WITH sizes(dataset, row_count) AS (
    SELECT 'outreach_ledger', count(*) FROM outreach_ledger
    UNION ALL SELECT 'attempt_detail', count(*) FROM attempt_detail
    UNION ALL SELECT 'kpi_summary', count(*) FROM kpi_summary
    UNION ALL SELECT 'outcome_distribution', count(*) FROM outcome_distribution
    UNION ALL SELECT 'stage_by_action_status', count(*) FROM stage_by_action_status
    UNION ALL SELECT 'exception_queue', count(*) FROM exception_queue
    UNION ALL SELECT 'partner_scorecard', count(*) FROM partner_scorecard
)
SELECT *, (SELECT as_of FROM log_clock) AS as_of FROM sizes
