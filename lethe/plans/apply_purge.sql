-- v_xml_cdr survivors under the policy table.
WITH {{rule_tiers}},
keep AS (SELECT 1)
SELECT c.* FROM v_xml_cdr c LEFT JOIN tiers k ON k.domain_uuid = c.domain_uuid
WHERE NOT coalesce(c.start_stamp <= to_timestamp(1735689600 - k.days * 86400), false)
