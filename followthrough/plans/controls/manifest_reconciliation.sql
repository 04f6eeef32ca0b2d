-- uses: latest_manifests
WITH landed AS (
    SELECT batch_id, count(lead_id) AS arrived
    FROM (SELECT batch_id, lead_id FROM routing_hops UNION SELECT batch_id, lead_id FROM lead_deliveries)
    WHERE batch_id IS NOT NULL
    GROUP BY batch_id
)
SELECT batch_id, source, expected_rows, coalesce(arrived, 0) AS landed_rows, expected_rows - landed_rows AS missing_rows,
       CASE WHEN sent_at IS NULL THEN 'no_manifest' WHEN expected_rows IS NULL THEN 'no_count'
            WHEN missing_rows > 0 THEN 'short' WHEN missing_rows < 0 THEN 'over' ELSE 'complete' END AS verdict
FROM latest_manifests FULL JOIN landed USING (batch_id)
