-- Rows that arrive, expire and stay in seven daily runs from 2024-12-26; call records arrive when they are stored.
WITH {{rule_tiers}},
runs AS (SELECT CAST(k AS INTEGER) AS k, 1735171200000000 + k * 86400000000 AS us FROM range(0, 7) AS r(k)),
timed AS (
  SELECT 'v_call_recordings' AS target, domain_uuid, CAST(epoch_us(call_recording_date) AS HUGEINT) AS us, 0 AS stored FROM v_call_recordings
  UNION ALL SELECT 'v_xml_cdr', domain_uuid, epoch_us(start_stamp), epoch_us(insert_date) FROM v_xml_cdr
  UNION ALL SELECT 'v_fax_files', domain_uuid, epoch_us(fax_date), 0 FROM v_fax_files
  UNION ALL SELECT 'v_fax_logs', domain_uuid, epoch_us(fax_date), 0 FROM v_fax_logs
  UNION ALL SELECT 'v_voicemail_messages', domain_uuid, CAST(created_epoch AS HUGEINT) * 1000000, 0 FROM v_voicemail_messages
),
placed AS (
  SELECT t.target,
         (SELECT min(k) FROM runs r WHERE r.us >= t.stored) AS came,
         (SELECT min(k) FROM runs r WHERE r.us >= t.stored AND t.us <= r.us - CAST(p.days AS HUGEINT) * 86400000000) AS went
  FROM timed t LEFT JOIN tiers p ON p.domain_uuid = t.domain_uuid
),
targets AS (SELECT * FROM (VALUES ('v_call_recordings'), ('v_xml_cdr'), ('v_fax_files'),
                                   ('v_fax_logs'), ('v_voicemail_messages')) AS v(target))
SELECT DATE '2024-12-26' + r.k AS run_date, t.target,
       count(*) FILTER (WHERE p.came = r.k) AS arrived, count(*) FILTER (WHERE p.went = r.k) AS expired,
       count(*) FILTER (WHERE p.came <= r.k AND (p.went IS NULL OR p.went > r.k)) AS kept
FROM runs r CROSS JOIN targets t LEFT JOIN placed p ON p.target = t.target
GROUP BY r.k, t.target
