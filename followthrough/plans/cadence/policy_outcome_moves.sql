-- uses: scenario_outcomes
SELECT scenario, labels[outcome] AS from_outcome, labels[scenario_outcome] AS to_outcome, count(*) AS leads
FROM (SELECT *, ['1. Untouched', '2. Dead-end', '3. Abandoned', '4. Exhausted', '5. Connected'] AS labels FROM scenario_outcomes)
GROUP BY ALL
