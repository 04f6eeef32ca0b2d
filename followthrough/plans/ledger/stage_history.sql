-- uses: ordered_attempts
WITH moments AS (
    SELECT lead_id, received_at AS moment, 1 AS level FROM leads
    UNION ALL
    SELECT lead_id, greatest(attempted_at, received_at),
           if(bool_or(is_connect) OVER so_far, 5, 2 + least(2, count(CASE WHEN is_touch THEN 1 END) OVER so_far))
    FROM ordered_attempts JOIN leads USING (lead_id)
    WINDOW so_far AS (PARTITION BY lead_id ORDER BY attempted_at)
), held AS (
    SELECT lead_id, moment, max(level) AS level FROM moments GROUP BY lead_id, moment
)
SELECT lead_id,
       ['1. Received', '2. Routed', '3. First touch', '4. Follow-up', '5. Outcome'][level] AS stage,
       min(moment) AS entered_at,
       lead(min(moment)) OVER (PARTITION BY lead_id ORDER BY level) AS left_at
FROM held
GROUP BY lead_id, level
