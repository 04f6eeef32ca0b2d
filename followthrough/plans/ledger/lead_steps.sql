-- uses: ordered_attempts
WITH results(status, result) AS (
    VALUES ('completed', 'connected'), ('no_answer', 'no answer'), ('voicemail', 'voicemail'), ('delivered', 'delivered')
)
SELECT lead_id,
       list(if(channel = 'call', 'call:', 'text:') || coalesce(result, 'failed (landline)') ORDER BY attempt_number) AS steps
FROM ordered_attempts LEFT JOIN results USING (status)
GROUP BY lead_id
