-- uses: lead_progress
SELECT lead_id, 'Route and place the first call' AS owed_action, received_at + INTERVAL 15 MINUTE AS due_at
FROM lead_progress WHERE outcome = 1
UNION ALL
SELECT lead_id, 'Call instead: the SMS path is unusable', last_attempt_at + INTERVAL 5 MINUTE
FROM lead_progress WHERE outcome = 2
UNION ALL
SELECT lead_id, 'Send the follow-up text', first_attempt_at + INTERVAL 20 MINUTE
FROM lead_progress WHERE outcome = 3 AND may_text AND texts = 0
UNION ALL
SELECT lead_id, 'Place the follow-up call', received_at + INTERVAL 360 MINUTE
FROM lead_progress WHERE outcome = 3 AND NOT (may_text AND texts = 0)
