WITH days AS (
    SELECT source, received_at::DATE AS received_date, count(*) AS leads,
           unnest(['consent_sms', 'email']) AS column_name,
           unnest([count(*) - count(consent_sms), count(*) - count(email)]) AS empty
    FROM leads
    GROUP BY source, received_date
), pooled AS (
    SELECT *, nullif(sum(leads) OVER so_far - leads, 0) AS prior_leads, sum(empty) OVER so_far - empty AS prior_empty
    FROM days
    WINDOW so_far AS (PARTITION BY source, column_name ORDER BY received_date)
)
SELECT source, received_date, column_name, leads, empty / leads AS null_rate, prior_empty / prior_leads AS prior_null_rate,
       (leads >= 10 AND 4 * (empty * prior_leads - prior_empty * leads) >= leads * prior_leads) IS TRUE AS drifted
FROM pooled
