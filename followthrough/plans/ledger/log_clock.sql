SELECT max(attempted_at) AS as_of FROM outreach_attempts
