-- uses: keyed_leads
WITH numbered AS (
    SELECT lead_id, received_at < lag(received_at) OVER (PARTITION BY source ORDER BY lead_number) AS steps_back
    FROM keyed_leads
    WHERE lead_number IS NOT NULL
)
SELECT source, count(*) AS leads,
       count(*) FILTER (received_at = date_trunc('hour', received_at)) AS on_the_hour, on_the_hour / count(*) AS on_the_hour_share,
       count(*) FILTER (steps_back) AS out_of_order, out_of_order / count(*) AS out_of_order_share
FROM keyed_leads LEFT JOIN numbered USING (lead_id)
GROUP BY source
