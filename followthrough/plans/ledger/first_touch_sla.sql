-- uses: lead_progress
-- The bands of time to first touch, each with its least and greatest number of minutes.
WITH bands(label, low, high) AS (
    VALUES ('1. Under 5 min', NULL, 5), ('2. 5-15 min', 6, 15), ('3. 15-60 min', 16, 60), ('4. 1-4 hrs', 61, 240),
           ('5. Over 4 hrs', 241, NULL)
)
SELECT lead_id,
       latency AS minutes_to_first_touch,
       15 AS sla_minutes,
       CASE latency <= 15 WHEN true THEN 'Met' WHEN false THEN 'Late' ELSE 'No touch' END AS sla_status,
       (latency > 15) IS TRUE AS flag_late_first_touch,
       coalesce(label, '6. No touch') AS first_touch_bucket,
       outcome >= 4 AND latency <= 15 AS handling_success
FROM lead_progress LEFT JOIN bands ON latency BETWEEN coalesce(low, latency) AND coalesce(high, latency)
