SELECT 'leads' AS table_name,
       ['lead_id', 'source', 'received_at', 'first_name', 'last_name', 'phone', 'email',
        'consent_sms', 'consent_call', 'property_zip', 'lead_type', 'status'] AS agreed
UNION ALL
SELECT 'outreach_attempts', ['attempt_id', 'lead_id', 'channel', 'attempted_at', 'status', 'agent_id']
