-- uses: lead_progress
SELECT reachable_attempts AS touches, count(*) AS leads, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, reachable_attempts) = 1 AS is_mode
FROM lead_progress
WHERE outcome IN (3, 4)
GROUP BY reachable_attempts
