-- uses: lead_progress
WITH labels(outcome, primary_outcome, outcome_group, area) AS (
    VALUES (1, '1. Untouched', 'Process failure', 'Ingestion / routing'),
           (2, '2. Dead-end', 'Process failure', 'Channel selection'),
           (3, '3. Abandoned', 'Process failure', 'Follow-up scheduling'),
           (4, '4. Exhausted', 'Completed, no response', 'Lead quality / contactability'),
           (5, '5. Connected', 'Connected', 'None')
)
SELECT lead_id,
       primary_outcome,
       ['1. Received', '2. Routed', '3. First touch', '4. Follow-up', '5. Outcome'][stage] AS current_stage,
       outcome_group,
       outcome IN (3, 4) AS cadence_eligible,
       outcome = 4 AS cadence_complete,
       area AS likely_investigation_area
FROM lead_progress JOIN labels USING (outcome)
