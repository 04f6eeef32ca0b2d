-- uses: keyed_leads
SELECT phone_e164, count(*) AS leads_for_person, count(DISTINCT source) AS partners,
       min(received_at) AS first_seen, first(lead_id ORDER BY received_at, lead_id) AS first_lead_id
FROM keyed_leads
GROUP BY phone_e164
