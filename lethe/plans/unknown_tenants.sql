-- First listed name that no tenant has, per syntactically valid rule list.
WITH {{rule_tiers}}
SELECT rule_id, field, name, position FROM missing_names
