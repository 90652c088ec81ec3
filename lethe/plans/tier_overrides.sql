-- Tenant rows named by an include rule whose key keeps a shorter period elsewhere.
WITH {{rule_tiers}}
SELECT DISTINCT f.rule_id, d.domain_uuid, d.domain_name, f.days AS named_days,
       k.days AS effective_days, k.rule_id AS winning_rule_id
FROM in_force f
JOIN rule_names n ON n.rule_id = f.rule_id AND n.field = 'domains'
JOIN v_domains d ON d.domain_name = n.name
JOIN tiers k ON k.domain_uuid = d.domain_uuid
WHERE f.mode = 'include' AND k.days < f.days
