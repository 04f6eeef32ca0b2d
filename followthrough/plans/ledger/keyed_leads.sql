SELECT *,
       '+1' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone_e164,
       regexp_full_match(phone_e164, '\+1[2-9][0-9]{2}[2-9][0-9]{6}') AS is_dialable,
       consent_sms IS TRUE AS may_text,
       if(may_text, 3, 2) AS touches_owed,
       if(regexp_full_match(lead_id, 'L-[1-9][0-9]{0,17}'), try_cast(lead_id[3:] AS BIGINT), NULL) AS lead_number
FROM leads
