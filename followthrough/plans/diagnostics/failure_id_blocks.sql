-- uses: lead_progress
WITH failed AS (
    SELECT *, if(attempts = 0, 'untouched', 'late') AS failure
    FROM lead_progress
    WHERE lead_number IS NOT NULL AND (attempts = 0 OR latency > 15)
), islands AS (
    SELECT *, lead_number - row_number() OVER (PARTITION BY source, failure ORDER BY lead_number) AS island FROM failed
)
SELECT min(lead_number) AS first_number, max(lead_number) AS last_number, source, failure, count(*) AS leads,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM islands
GROUP BY source, failure, island
HAVING count(*) >= 3
