-- uses: first_touch_sla
SELECT source, sla_status, count(*) AS leads, min(minutes_to_first_touch) AS min_minutes,
       median(minutes_to_first_touch::DOUBLE) AS median_minutes, max(minutes_to_first_touch) AS max_minutes
FROM first_touch_sla JOIN leads USING (lead_id)
GROUP BY source, sla_status
