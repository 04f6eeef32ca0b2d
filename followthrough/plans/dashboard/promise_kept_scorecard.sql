-- uses: outreach_ledger
SELECT source, count(*) AS leads,
       avg((handling_success AND NOT (flag_consent_violation OR flag_contact_after_connect OR flag_duplicate_journey))::INT)
           AS promise_kept_rate,
       count(first_touch_at) / count(*) AS coverage,
       median(minutes_to_first_touch::DOUBLE) AS median_first_touch,
       sum(texts) / nullif(count(first_connect_at), 0) AS texts_per_connect
FROM outreach_ledger
GROUP BY source
