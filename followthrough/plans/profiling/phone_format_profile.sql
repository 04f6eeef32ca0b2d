-- uses: keyed_leads
SELECT source,
       CASE regexp_replace(phone, '[0-9]', '0', 'g')
           WHEN '000.000.0000' THEN 'dotted'
           WHEN '+00000000000' THEN if(starts_with(phone, '+1'), 'e164', 'other')
           WHEN '(000) 000-0000' THEN 'parenthesized'
           WHEN '000-000-0000' THEN 'dashed'
           WHEN '0000000000' THEN 'digits_only'
           ELSE 'other' END AS phone_format,
       count(*) AS leads, count(*) FILTER (NOT is_dialable) AS invalid_leads
FROM keyed_leads
GROUP BY source, phone_format
