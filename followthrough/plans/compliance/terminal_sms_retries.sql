-- uses: ordered_attempts
WITH errors AS (
    SELECT lead_id, min(attempt_number) AS first_error, min(attempted_at) AS first_error_at, count(*) AS wasted_attempts
    FROM ordered_attempts
    WHERE channel = 'sms' AND status = 'failed_err30006_landline'
    GROUP BY lead_id
)
SELECT lead_id, first_error_at, wasted_attempts,
       count(*) FILTER (attempt_number > first_error AND channel = 'sms') AS retries,
       bool_or(attempt_number > first_error AND channel = 'call') AS called_afterwards,
       consent_call AS call_permitted
FROM errors JOIN ordered_attempts USING (lead_id) JOIN leads USING (lead_id)
GROUP BY ALL
