-- uses: kept_leads AS leads, kept_attempts AS outreach_attempts, partner_scorecard, reconciliation_funnel
SELECT source, s.leads, attempts_logged AS attempts, s.* EXCLUDE (source, leads)
FROM partner_scorecard s JOIN reconciliation_funnel USING (source)
