-- uses: lead_activity
WITH passes AS (
    SELECT lead_id, min(ingested_at) AS ingested_at, min(routed_at) AS routed_at FROM routing_hops GROUP BY lead_id
), delays AS (
    SELECT source, unnest(['delivery', 'routing', 'dialing']) AS hop,
           date_diff('microsecond', unnest([received_at, ingested_at, routed_at]),
                     unnest([ingested_at, routed_at, first_attempt_at])) / 6e7 AS minutes
    FROM leads JOIN passes USING (lead_id) JOIN lead_activity USING (lead_id)
)
SELECT source, hop, count(*) AS leads, median(minutes) AS median_minutes, max(minutes) AS max_minutes
FROM delays
WHERE minutes IS NOT NULL
GROUP BY source, hop
