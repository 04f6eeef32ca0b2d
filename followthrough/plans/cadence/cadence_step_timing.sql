-- uses: ordered_attempts
WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY attempt_number) AS nth FROM ordered_attempts WHERE channel = 'call'
), to_text AS (
    SELECT min(date_diff('microsecond', c.attempted_at, t.attempted_at)) / 6e7 AS minutes
    FROM calls c JOIN ordered_attempts t USING (lead_id)
    WHERE c.nth = 1 AND t.channel = 'sms' AND t.attempt_number > c.attempt_number
    GROUP BY lead_id
)
SELECT 'first_call_to_text' AS step, count(*) AS leads, median(minutes) AS median_minutes FROM to_text
UNION ALL
SELECT 'receipt_to_second_call', count(*), median(date_diff('microsecond', received_at, attempted_at) / 6e7)
FROM calls JOIN leads USING (lead_id)
WHERE nth = 2
