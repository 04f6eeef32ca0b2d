-- uses: parsed_lines
SELECT file_name, line_no, well_formed, texts['attempt_id'] AS attempt_id, texts['lead_id'] AS lead_id,
       texts['channel'] AS channel, times['attempted_at'] AS attempted_at, texts['status'] AS status,
       texts['agent_id'] AS agent_id
FROM parsed_lines
WHERE table_name = 'outreach_attempts'
