-- uses: streamed_leads, streamed_attempts, stream_clock
SELECT lead_id, source, received_at, received_at + INTERVAL 15 MINUTE AS due_at
FROM streamed_leads l
WHERE received_at + INTERVAL 930 SECOND <= (SELECT as_of FROM stream_clock)
  AND NOT EXISTS (SELECT 1 FROM streamed_attempts a
                  WHERE a.lead_id = l.lead_id AND NOT starts_with(a.status, 'failed')
                    AND attempted_at < received_at + INTERVAL 930 SECOND)
