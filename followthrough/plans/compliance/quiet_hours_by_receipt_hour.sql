-- uses: attempt_detail, lead_zones
WITH second_call AS (
    SELECT lead_id, outside_quiet_hours FROM attempt_detail WHERE channel = 'call'
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY attempt_number) = 2
)
SELECT lead_timezone, hour(received_at)::INT AS received_hour, count(*) AS leads,
       count(outside_quiet_hours) AS second_calls, count(*) FILTER (outside_quiet_hours) AS quiet_second_calls,
       avg(outside_quiet_hours::INT) AS quiet_share
FROM leads JOIN lead_zones USING (lead_id) LEFT JOIN second_call USING (lead_id)
GROUP BY lead_timezone, received_hour
