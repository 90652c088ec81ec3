-- Rows each daily run removes over 31 runs from 2025-01-01, each acting on what earlier runs left.
WITH {{rule_tiers}},
runs AS (SELECT CAST(k AS INTEGER) AS k FROM range(0, 31) AS r(k)),
targets AS (SELECT * FROM (VALUES ('v_call_recordings'), ('v_xml_cdr'), ('v_fax_files'),
                                   ('v_fax_logs'), ('v_voicemail_messages')) AS v(target)),
timed AS (
  SELECT 'v_call_recordings' AS target, epoch_us(t.call_recording_date) AS us, k.days
  FROM v_call_recordings t JOIN tiers k USING (domain_uuid) WHERE t.call_recording_date IS NOT NULL
  UNION ALL SELECT 'v_xml_cdr', epoch_us(t.start_stamp), k.days
  FROM v_xml_cdr t JOIN tiers k USING (domain_uuid) WHERE t.start_stamp IS NOT NULL
  UNION ALL SELECT 'v_fax_files', epoch_us(t.fax_date), k.days
  FROM v_fax_files t JOIN tiers k USING (domain_uuid) WHERE t.fax_date IS NOT NULL
  UNION ALL SELECT 'v_fax_logs', epoch_us(t.fax_date), k.days
  FROM v_fax_logs t JOIN tiers k USING (domain_uuid) WHERE t.fax_date IS NOT NULL
  UNION ALL SELECT 'v_voicemail_messages', CAST(t.created_epoch AS HUGEINT) * 1000000, k.days
  FROM v_voicemail_messages t JOIN tiers k USING (domain_uuid) WHERE t.created_epoch IS NOT NULL
),
indexed AS (
  SELECT target,
         greatest(0, CAST(ceil((us - (1735689600000000 - CAST(days AS HUGEINT) * 86400000000)) / 86400000000.0) AS BIGINT)) AS k
  FROM timed
  WHERE us <= (1735689600000000 + 30 * 86400000000) - CAST(days AS HUGEINT) * 86400000000
),
counts AS (SELECT target, k, count(*) AS expired FROM indexed GROUP BY target, k)
SELECT DATE '2025-01-01' + runs.k AS run_date, targets.target, coalesce(counts.expired, 0) AS expired
FROM runs CROSS JOIN targets
LEFT JOIN counts ON counts.k = runs.k AND counts.target = targets.target
