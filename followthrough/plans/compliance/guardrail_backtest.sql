-- uses: attempt_detail, keyed_leads
WITH guards AS (
    SELECT unnest(['none', 'consent', 'quiet_hours', 'circuit_breaker', 'stop_on_connect', 'all']) AS guard
), permitted AS (
    SELECT guard, a.* FROM attempt_detail a JOIN keyed_leads USING (lead_id), guards
    WHERE (guard NOT IN ('consent', 'all') OR if(channel = 'sms', may_text, consent_call))
      AND (guard NOT IN ('quiet_hours', 'all') OR NOT outside_quiet_hours)
), unbroken AS (
    FROM permitted
    QUALIFY (guard IN ('circuit_breaker', 'all') AND channel = 'sms' AND attempt_number > min(attempt_number)
        FILTER (channel = 'sms' AND status = 'failed_err30006_landline') OVER (PARTITION BY guard, lead_id)) IS NOT TRUE
), passed AS (
    FROM unbroken
    QUALIFY (guard IN ('stop_on_connect', 'all') AND attempted_at > min(attempted_at)
        FILTER (status = 'completed') OVER (PARTITION BY guard, lead_id)) IS NOT TRUE
), remains AS (
    SELECT guard, lead_id, count(*) AS kept, count(*) FILTER (NOT starts_with(status, 'failed')) AS touches,
           bool_or(channel = 'sms') AS texted, min(attempted_at) FILTER (NOT starts_with(status, 'failed')) AS touched_at,
           min(attempted_at) FILTER (status = 'completed') AS connected_at, max(attempted_at) AS ended_at
    FROM passed
    GROUP BY guard, lead_id
), judged AS (
    SELECT guard, source, attempts - coalesce(kept, 0) AS blocked, touched_at, connected_at, first_connect_at,
           (connected_at IS NOT NULL OR touches >= touches_owed) IS TRUE AS finished,
           (touched_at < received_at + INTERVAL 930 SECOND) IS TRUE AS timely,
           touched_at IS NULL OR (texted AND NOT may_text) OR ended_at > connected_at
               OR count(phone_e164) OVER (PARTITION BY guard, phone_e164) > 1 AS critical
    FROM (FROM lead_progress, guards) LEFT JOIN remains USING (guard, lead_id)
)
SELECT guard, source, count(*) AS leads, sum(blocked)::BIGINT AS blocked_attempts,
       count(*) FILTER (blocked > 0) AS affected_leads, count(first_connect_at) - count(connected_at) AS lost_connects,
       avg((finished AND timely)::INT) AS handling_success_rate, avg((NOT finished)::INT) AS process_failure_rate,
       avg(timely::INT) AS sla_attainment,
       avg(finished::INT) FILTER (touched_at IS NOT NULL AND connected_at IS NULL) AS cadence_completion,
       count(connected_at) / count(*) AS connect_rate, count(*) FILTER (critical) AS critical_exceptions
FROM judged
GROUP BY guard, source
