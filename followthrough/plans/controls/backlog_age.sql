-- uses: log_clock
SELECT source, count(*) AS waiting,
       count(*) FILTER ((SELECT as_of FROM log_clock) > received_at + INTERVAL 15 MINUTE) AS past_sla,
       first(lead_id ORDER BY received_at, lead_id) AS oldest_lead_id, min(received_at) AS oldest_received_at,
       round(date_diff('microsecond', min(received_at), (SELECT as_of FROM log_clock)) / 3.6e9)::INT AS oldest_age_hours
FROM leads ANTI JOIN outreach_attempts USING (lead_id)
GROUP BY source
