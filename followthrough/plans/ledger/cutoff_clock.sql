SELECT TIMESTAMP '2026-01-15 12:00:00' AS as_of
