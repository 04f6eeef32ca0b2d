-- uses: keyed_leads, lead_activity
-- Outcomes and stages are given by their numbers. Their labels are in lead_outcomes.
SELECT *,
       CASE WHEN first_connect_at IS NOT NULL THEN 5
            WHEN reachable_attempts >= touches_owed THEN 4
            WHEN reachable_attempts > 0 THEN 3
            WHEN attempts > 0 THEN 2
            ELSE 1 END AS outcome,
       CASE WHEN outcome NOT IN (3, 4) THEN outcome WHEN reachable_attempts > 1 THEN 4 ELSE 3 END AS stage,
       round(date_diff('microsecond', received_at, first_touch_at) / 6e7)::INT AS latency
FROM keyed_leads JOIN lead_activity USING (lead_id)
