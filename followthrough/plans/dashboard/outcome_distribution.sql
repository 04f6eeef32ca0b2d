-- uses: lead_outcomes
SELECT primary_outcome,
       ['Engineering (ingestion)', 'Engineering (telecom) + Ops', 'Ops + Engineering (sequencer)',
        'Partner mgmt / Marketing', 'Sales'][primary_outcome[1]::INT] AS outcome_owner,
       count(*) AS leads,
       count(*) / (SELECT count(*) FROM leads) AS share
FROM lead_outcomes
GROUP BY primary_outcome
