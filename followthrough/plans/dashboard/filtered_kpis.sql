-- uses: lead_scores
SELECT count(*) AS leads,
       avg(succeeded) AS handling_success_rate, avg(failed) AS process_failure_rate, avg(timely) AS sla_attainment,
       avg(completed) AS cadence_completion, avg(connected) AS connect_rate, count(critical) AS critical_exceptions
FROM lead_scores
WHERE source IN ('Zelmorra Homes', 'Tavnor Leads', 'Brindlehatch')
  AND received_at::DATE BETWEEN DATE '2025-12-01' AND DATE '2026-02-28'
  AND consent_sms IS NOT FALSE
