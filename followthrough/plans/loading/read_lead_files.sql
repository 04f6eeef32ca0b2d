-- uses: parsed_lines
SELECT file_name, line_no, well_formed, texts['lead_id'] AS lead_id, texts['source'] AS source,
       times['received_at'] AS received_at, texts['first_name'] AS first_name, texts['last_name'] AS last_name,
       texts['phone'] AS phone, texts['email'] AS email, booleans['consent_sms'] AS consent_sms,
       booleans['consent_call'] AS consent_call, texts['property_zip'] AS property_zip,
       texts['lead_type'] AS lead_type, texts['status'] AS status,
       '+1' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone_e164
FROM parsed_lines
WHERE table_name = 'leads'
