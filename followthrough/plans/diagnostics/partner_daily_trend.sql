-- uses: lead_progress
WITH days AS (
    SELECT source, received_at::DATE AS received_date, count(*) AS leads, count(*) FILTER (outcome <= 3) AS failures
    FROM lead_progress
    GROUP BY source, received_date
)
SELECT today.source, today.received_date, today.leads, today.failures / today.leads AS failure_rate,
       coalesce(sum(earlier.leads), 0)::BIGINT AS prior_leads, sum(earlier.failures) / sum(earlier.leads) AS prior_failure_rate
FROM days today
LEFT JOIN days earlier ON earlier.source = today.source AND today.received_date - earlier.received_date BETWEEN 1 AND 7
GROUP BY ALL
