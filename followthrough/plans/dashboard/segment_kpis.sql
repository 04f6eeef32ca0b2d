-- uses: lead_scores
WITH members AS (
    SELECT *,
           unnest(['sms_consent', 'received_date', 'all']) AS dimension,
           unnest([if(consent_sms IS NULL, 'Not captured', if(consent_sms, 'Yes', 'No')),
                   strftime(received_at, '%Y-%m-%d'), 'all']) AS segment
    FROM lead_scores
)
SELECT dimension, segment, count(*) AS leads,
       avg(succeeded) AS handling_success_rate, avg(failed) AS process_failure_rate, avg(timely) AS sla_attainment,
       avg(completed) AS cadence_completion, avg(connected) AS connect_rate, count(critical) AS critical_exceptions
FROM members
GROUP BY dimension, segment
