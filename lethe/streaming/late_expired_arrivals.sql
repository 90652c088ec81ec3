-- Call records already past their tenant's cutoff when stored.
WITH {{rule_tiers}}
SELECT c.xml_cdr_uuid, c.domain_uuid, c.start_stamp, c.insert_date,
       CAST(floor((epoch_us(c.insert_date) - epoch_us(c.start_stamp)) / 86400000000.0) AS BIGINT) AS days_late
FROM v_xml_cdr c JOIN tiers k ON k.domain_uuid = c.domain_uuid
WHERE epoch_us(c.start_stamp) <= epoch_us(c.insert_date) - CAST(k.days AS BIGINT) * 86400000000
