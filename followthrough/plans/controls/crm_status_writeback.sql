-- uses: next_actions
SELECT lead_id, status AS old_status, lifecycle_status_should_be AS new_status
FROM leads JOIN next_actions USING (lead_id)
WHERE old_status <> new_status
