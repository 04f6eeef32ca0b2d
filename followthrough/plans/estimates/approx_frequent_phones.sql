-- uses: keyed_leads
SELECT phone_e164, count(*) AS attempts
FROM outreach_attempts JOIN keyed_leads USING (lead_id)
GROUP BY phone_e164
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
