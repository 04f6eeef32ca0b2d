-- uses: keyed_leads
WITH sent AS (
    SELECT phone_e164, source, min(received_at) AS sent_at FROM keyed_leads GROUP BY phone_e164, source
)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared_people,
       count(*) FILTER (a.sent_at < b.sent_at) AS a_first, count(*) FILTER (b.sent_at < a.sent_at) AS b_first
FROM sent a JOIN sent b ON a.phone_e164 = b.phone_e164 AND a.source < b.source
GROUP BY a.source, b.source
