-- uses: streamed_attempts
SELECT * FROM outreach_attempts
UNION ALL BY NAME
SELECT * FROM streamed_attempts WHERE attempt_id NOT IN (SELECT attempt_id FROM outreach_attempts)
