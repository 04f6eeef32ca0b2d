-- uses: cutoff_clock
SELECT * FROM leads WHERE received_at <= (SELECT as_of FROM cutoff_clock)
