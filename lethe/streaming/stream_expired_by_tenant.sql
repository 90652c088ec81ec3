-- Final running count of expiring call records per tenant key under the policy table.
WITH {{rule_tiers}}
SELECT c.domain_uuid, count(*) AS expired
FROM v_xml_cdr c JOIN tiers k ON k.domain_uuid = c.domain_uuid
WHERE c.start_stamp <= to_timestamp(1735689600 - k.days * 86400)
GROUP BY c.domain_uuid
