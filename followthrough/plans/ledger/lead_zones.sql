SELECT lead_id, coalesce(time_zone, 'America/Chicago') AS lead_timezone
FROM leads LEFT JOIN zip_timezones USING (property_zip)
