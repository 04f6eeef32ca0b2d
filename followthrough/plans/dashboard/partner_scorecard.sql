-- uses: lead_scores
SELECT source, count(*) AS leads,
       avg(succeeded) AS handling_success_rate, avg(failed) AS process_failure_rate, avg(timely) AS sla_attainment,
       avg(completed) AS cadence_completion, avg(connected) AS connect_rate, count(critical) AS critical_exceptions
FROM lead_scores
GROUP BY source
