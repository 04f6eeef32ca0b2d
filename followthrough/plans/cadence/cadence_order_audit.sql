-- uses: keyed_leads, ordered_attempts
WITH counted AS (
    SELECT * FROM ordered_attempts WHERE is_touch
    QUALIFY (attempt_number > min(attempt_number) FILTER (is_connect) OVER (PARTITION BY lead_id)) IS NOT TRUE
), touches AS (
    SELECT lead_id, list(channel ORDER BY attempt_number) AS made, bool_or(is_connect) AS connected FROM counted GROUP BY lead_id
), compared AS (
    SELECT *, if(may_text, ['call', 'sms', 'call'], ['call', 'call']) AS promised FROM keyed_leads LEFT JOIN touches USING (lead_id)
)
SELECT source,
       CASE WHEN made IS NULL THEN 'no_touch'
            WHEN made[:len(promised)] <> promised[:len(made)] THEN 'wrong_order'
            WHEN len(made) > len(promised) THEN 'extra_touches'
            WHEN len(made) = len(promised) OR connected THEN 'as_promised'
            ELSE 'stopped_short' END AS verdict,
       count(*) AS leads
FROM compared
GROUP BY source, verdict
