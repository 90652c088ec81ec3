-- One period per tenant key: the shortest among rules in force reaching it.
WITH {{rule_tiers}}
SELECT domain_uuid, days, rule_id FROM tiers
