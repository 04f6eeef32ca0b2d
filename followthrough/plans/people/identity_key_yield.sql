-- uses: keyed_leads
WITH holders(key_type, leads) AS (
    SELECT 'raw_phone', count(*) FROM keyed_leads GROUP BY phone
    UNION ALL SELECT 'phone_e164', count(*) FROM keyed_leads GROUP BY phone_e164
    UNION ALL SELECT 'email', count(*) FROM keyed_leads WHERE email IS NOT NULL GROUP BY email
    UNION ALL SELECT 'name', count(*) FROM keyed_leads GROUP BY first_name, last_name
    UNION ALL SELECT unnest(['raw_phone', 'phone_e164', 'email', 'name']), NULL
)
SELECT key_type, count(leads) AS distinct_keys, count(*) FILTER (leads > 1) AS shared_keys,
       coalesce(sum(leads) FILTER (leads > 1), 0)::BIGINT AS leads_on_shared_keys,
       shared_keys / nullif(distinct_keys, 0) AS duplicate_rate
FROM holders
GROUP BY key_type
