-- uses: scenario_outcomes
SELECT scenario,
       avg((is_on_time AND scenario_outcome >= 4)::INT) AS handling_success_rate,
       avg((scenario_outcome <= 3)::INT) AS process_failure_rate,
       avg(is_on_time::INT) AS sla_attainment,
       avg(CASE scenario_outcome WHEN 3 THEN 0 WHEN 4 THEN 1 END) AS cadence_completion
FROM policy_scenarios LEFT JOIN scenario_outcomes USING (scenario)
GROUP BY scenario
