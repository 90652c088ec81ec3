-- Every (rule in force, tenant row) pair, with the rule's cutoff.
WITH {{rule_tiers}}
SELECT rule_id, domain_uuid, domain_name, days, to_timestamp(1735689600 - days * 86400) AS cutoff FROM reach
