-- uses: lead_steps
WITH compared AS (
    SELECT *, (SELECT steps FROM lead_steps GROUP BY steps ORDER BY count(*) DESC, array_to_string(steps, ' > ') LIMIT 1) AS dominant
    FROM lead_steps
)
SELECT lead_id, array_to_string(steps, ' > ') AS what_happened, array_to_string(dominant, ' > ') AS dominant_journey,
       len(steps)::INT AS steps_done, dominant[len(steps) + 1] AS missing_step
FROM compared
WHERE len(steps) < len(dominant) AND steps = dominant[:len(steps)]
