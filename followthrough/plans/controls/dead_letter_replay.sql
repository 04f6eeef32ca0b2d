-- uses: delivery_quarantine
WITH repaired AS (
    SELECT delivery_id, reasons, lower(trim(lead_type, ' ')) AS lead_type,
           if(regexp_full_match(property_zip, '[0-9]{5}-[0-9]{4}'), property_zip[:5], property_zip) AS property_zip
    FROM delivery_quarantine JOIN lead_deliveries USING (delivery_id)
    WHERE NOT accepted
), rechecked AS (
    SELECT *, [reason FOR reason IN reasons
               IF NOT (reason = 'domain:lead_type' AND lead_type IN ('buyer', 'seller'))
                  AND NOT (reason = 'domain:property_zip' AND length(property_zip) <= 5)] AS remaining
    FROM repaired
)
SELECT delivery_id, lead_type, property_zip, len(remaining) = 0 AS released, remaining AS reasons FROM rechecked
