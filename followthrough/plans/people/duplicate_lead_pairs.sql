-- uses: lead_progress
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY phone_e164 ORDER BY received_at, lead_id) AS place FROM lead_progress
)
SELECT later.lead_id, earlier.lead_id AS previous_lead_id, later.phone_e164,
       date_diff('microsecond', earlier.received_at, later.received_at) / 3.6e9 AS hours_apart,
       later.source <> earlier.source AS different_partner,
       later.property_zip <> earlier.property_zip AS different_zip,
       later.agent_id <> earlier.agent_id AS different_agent,
       later.outcome = 5 AND earlier.outcome = 5 AS both_connected
FROM ranked later JOIN ranked earlier ON later.phone_e164 = earlier.phone_e164 AND later.place = earlier.place + 1
