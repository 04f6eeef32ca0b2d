SELECT lead_id, source, received_at,
       CASE WHEN count(ingested_at) = 0 THEN 'never_queued' WHEN count(routed_at) > 0 THEN 'routed_not_dialed'
            WHEN count(h.skip_reason) > 0 THEN 'skipped' ELSE 'unassigned' END AS cause,
       CASE WHEN cause = 'skipped'
            THEN first(h.skip_reason ORDER BY ingested_at DESC, h.skip_reason) FILTER (h.skip_reason IS NOT NULL)
       END AS skip_reason,
       max(ingested_at) AS last_ingested_at
FROM leads LEFT JOIN routing_hops h USING (lead_id)
WHERE lead_id NOT IN (SELECT lead_id FROM outreach_attempts)
GROUP BY lead_id, source, received_at
