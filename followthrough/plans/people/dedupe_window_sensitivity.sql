-- uses: duplicate_lead_pairs
SELECT window_days, count(lead_id) AS repeat_leads,
       count(lead_id) / nullif((SELECT count(*) FROM leads), 0) AS repeat_share,
       count(*) FILTER (different_partner) AS from_other_partner, count(*) FILTER (different_zip) AS for_other_property
FROM (SELECT unnest([1, 7, 30, 90]) AS window_days) LEFT JOIN duplicate_lead_pairs ON hours_apart <= 24 * window_days
GROUP BY window_days
