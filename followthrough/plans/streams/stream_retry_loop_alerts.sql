-- uses: streamed_attempts
WITH retries AS (
    SELECT * FROM streamed_attempts
    WHERE channel = 'sms' AND status = 'failed_err30006_landline'
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY attempted_at, attempt_id) > 1
)
SELECT lead_id, date_trunc('hour', attempted_at) AS hour_start, max(attempted_at) AS last_retry_at
FROM retries
GROUP BY lead_id, hour_start
