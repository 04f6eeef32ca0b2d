-- uses: cutoff_clock
SELECT * FROM outreach_attempts WHERE attempted_at <= (SELECT as_of FROM cutoff_clock)
