-- uses: lead_progress
SELECT scenario, lead_id, outcome,
       (latency <= sla_minutes) IS TRUE AS is_on_time,
       if(outcome IN (3, 4),
          if(reachable_attempts >= if(may_text, touches_with_sms, touches_without_sms), 4, 3),
          outcome) AS scenario_outcome
FROM (SELECT *, unnest((SELECT list(s) FROM policy_scenarios s), recursive := true) FROM lead_progress)
