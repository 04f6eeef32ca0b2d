-- uses: keyed_leads, lead_steps
SELECT lead_id,
       touches_owed AS expected_touches,
       if(may_text, 'call > text > call', 'call > call') AS expected_cadence,
       coalesce(array_to_string(steps, ' > '), 'no attempt logged') AS what_happened
FROM keyed_leads LEFT JOIN lead_steps USING (lead_id)
