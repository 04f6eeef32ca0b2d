-- uses: streamed_leads
SELECT * FROM leads
UNION ALL BY NAME
SELECT * FROM streamed_leads WHERE lead_id NOT IN (SELECT lead_id FROM leads)
