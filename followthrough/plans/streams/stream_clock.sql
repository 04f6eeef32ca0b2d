SELECT max(event_time) AS as_of FROM lead_events
