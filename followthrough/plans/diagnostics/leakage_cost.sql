-- uses: lead_progress, lead_risk_flags
WITH judged AS (
    SELECT *, is_dialable AND consent_call AND NOT flag_repeat_lead AS is_workable,
           CASE WHEN is_workable AND outcome >= 4 THEN outcome - 4 END AS connected
    FROM lead_progress JOIN lead_risk_flags USING (lead_id)
), partners AS (
    SELECT source, count(*) AS leads, count(*) FILTER (outcome <= 3) AS process_failures,
           count(*) FILTER (outcome <= 3 AND is_workable) AS recoverable_leads,
           sum(if(may_text, 0, texts))::BIGINT AS texts_without_consent,
           count(*) FILTER (flag_quiet_hours_risk) AS quiet_hours_leads,
           coalesce(avg(connected), (SELECT avg(connected) FROM judged), 0) AS expected_connect_rate
    FROM judged
    GROUP BY source
), listed AS (
    SELECT lower(trim(source, ' ')) AS partner, cost_per_lead, close_rate, revenue_per_close FROM partner_prices
    QUALIFY row_number() OVER (PARTITION BY partner ORDER BY source) = 1
)
SELECT partners.*, (cost_per_lead + close_rate + revenue_per_close) IS NOT NULL AS has_own_prices,
       recoverable_leads * expected_connect_rate AS lost_connects,
       lost_connects * coalesce(close_rate, 0.05) * coalesce(revenue_per_close, 3000) AS revenue_at_risk,
       process_failures * coalesce(cost_per_lead, 40) AS wasted_lead_spend,
       texts_without_consent * 500::DOUBLE AS consent_exposure, quiet_hours_leads * 500::DOUBLE AS quiet_hours_exposure
FROM partners LEFT JOIN listed ON partner = lower(trim(source, ' '))
