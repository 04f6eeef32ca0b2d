-- uses: lead_progress, lead_outcomes
WITH sized AS (
    SELECT *, count(agent_id) OVER (PARTITION BY outcome, agent_id) AS with_agent,
           count(*) OVER (PARTITION BY outcome, source) AS with_partner
    FROM lead_progress JOIN lead_outcomes USING (lead_id)
)
SELECT primary_outcome, count(*) AS leads, count(DISTINCT agent_id) AS agents, count(DISTINCT source) AS partners,
       nullif(max(with_agent), 0) / count(*) AS top_agent_share, max(with_partner) / count(*) AS top_partner_share
FROM sized
GROUP BY primary_outcome
