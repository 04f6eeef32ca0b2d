-- uses: latest_manifests
WITH entries AS (
    SELECT source, expected_rows FROM latest_manifests
    UNION ALL BY NAME
    SELECT source, lead_id,
           lead_id IN (SELECT lead_id FROM routing_hops WHERE routed_at IS NOT NULL) AS is_routed,
           lead_id IN (SELECT lead_id FROM outreach_attempts) AS is_attempted
    FROM leads
)
SELECT source, coalesce(sum(expected_rows), 0)::BIGINT AS sent, count(lead_id) AS ingested,
       count(*) FILTER (is_routed) AS routed, count(*) FILTER (is_attempted) AS attempted,
       sent - ingested AS not_ingested, ingested - routed AS not_routed,
       count(*) FILTER (is_routed AND NOT is_attempted) AS routed_not_attempted
FROM entries
GROUP BY source
