-- uses: attempt_detail, lead_zones
WITH per_lead AS (
    SELECT scenario, lead_id, bool_or(outside_quiet_hours) AS usually_at_risk,
           count(*) FILTER (hour(timezone(lead_timezone, timezone(log_time_zone, attempted_at)))
                            NOT BETWEEN allowed_from_hour AND allowed_until_hour - 1) AS risky
    FROM (SELECT *, unnest((SELECT list(s) FROM policy_scenarios s), recursive := true) FROM attempt_detail)
    JOIN lead_zones USING (lead_id)
    GROUP BY scenario, lead_id
)
SELECT scenario, coalesce(sum(risky), 0)::BIGINT AS risk_attempts, count(*) FILTER (risky > 0) AS risk_leads,
       count(*) FILTER (usually_at_risk AND risky = 0) AS leads_cleared,
       count(*) FILTER (NOT usually_at_risk AND risky > 0) AS leads_added
FROM policy_scenarios LEFT JOIN per_lead USING (scenario)
GROUP BY scenario
