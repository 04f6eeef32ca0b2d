-- uses: lead_scores
WITH metrics AS (
    SELECT unnest(['handling_success_rate', 'process_failure_rate', 'sla_attainment', 'cadence_completion',
                   'connect_rate', 'critical_exceptions']) AS metric,
           unnest([avg(succeeded), avg(failed), avg(timely), avg(completed), avg(connected), count(critical)]) AS value
    FROM lead_scores
)
SELECT metric, value, target_value,
       if(metric IN ('process_failure_rate', 'critical_exceptions'), value <= target_value, value >= target_value) AS on_target
FROM metrics LEFT JOIN kpi_targets USING (metric)
