-- Each raw rule normalized: period, scope mode, names and status.
WITH {{rule_tiers}},
ordered_names AS (
  SELECT rule_id, field, list(name ORDER BY position) AS names FROM rule_names GROUP BY rule_id, field
)
SELECT v.rule_id, v.enabled,
       CASE WHEN v.status = 'ok' THEN v.days_value END AS days,
       CASE WHEN v.status = 'ok' THEN
         CASE WHEN v.exc_given THEN 'exclude' WHEN v.dom_all THEN 'all' ELSE 'include' END END AS mode,
       CASE WHEN v.status = 'ok' THEN
         CASE WHEN v.exc_given THEN ne.names WHEN v.dom_all THEN CAST([] AS VARCHAR[]) ELSE nd.names END END AS names,
       v.status,
       CASE WHEN v.status = 'unknown_domain' THEN v.missing_name END AS detail
FROM validated v
LEFT JOIN ordered_names nd ON nd.rule_id = v.rule_id AND nd.field = 'domains'
LEFT JOIN ordered_names ne ON ne.rule_id = v.rule_id AND ne.field = 'excluded'
