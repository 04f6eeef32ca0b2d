-- Types and checks `raw_fields`, which has one row per record and `column_name` with the text as `written`.
SELECT *,
       CASE WHEN regexp_full_match(written, ' *\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)? *')
                 AND NOT starts_with(trim(written, ' '), '0000')
            THEN try_strptime(trim(written, ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS as_time,
       CASE WHEN lower(trim(written, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
            WHEN lower(trim(written, ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS as_boolean,
       CASE WHEN written IS NULL THEN if(column_name IN ('email', 'consent_sms'), NULL, 'not_null')
            WHEN column_name IN ('received_at', 'attempted_at') AND as_time IS NULL THEN 'type'
            WHEN column_name IN ('consent_sms', 'consent_call') AND as_boolean IS NULL THEN 'type'
            WHEN column_name = 'lead_type' AND written NOT IN ('buyer', 'seller') THEN 'domain'
            WHEN column_name = 'channel' AND written NOT IN ('call', 'sms') THEN 'domain'
            WHEN column_name = 'property_zip' AND length(written) > 5 THEN 'domain' END AS rule
FROM raw_fields
