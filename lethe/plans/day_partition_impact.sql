-- Rows and expiring rows per table and UTC day of the row's time.
WITH {{rule_tiers}},
flagged AS (
  SELECT 'v_call_recordings' AS target, CASE WHEN t.call_recording_date <= TIMESTAMPTZ '9999-12-31 23:59:59.999999+00' THEN CAST(timezone('UTC', t.call_recording_date) AS DATE) END AS day,
         coalesce(t.call_recording_date <= to_timestamp(1735689600 - k.days * 86400), false) AS expired
  FROM v_call_recordings t LEFT JOIN tiers k ON k.domain_uuid = t.domain_uuid
  UNION ALL
  SELECT 'v_xml_cdr' AS target, CASE WHEN t.start_stamp <= TIMESTAMPTZ '9999-12-31 23:59:59.999999+00' THEN CAST(timezone('UTC', t.start_stamp) AS DATE) END AS day,
         coalesce(t.start_stamp <= to_timestamp(1735689600 - k.days * 86400), false) AS expired
  FROM v_xml_cdr t LEFT JOIN tiers k ON k.domain_uuid = t.domain_uuid
  UNION ALL
  SELECT 'v_fax_files' AS target, CASE WHEN t.fax_date <= TIMESTAMPTZ '9999-12-31 23:59:59.999999+00' THEN CAST(timezone('UTC', t.fax_date) AS DATE) END AS day,
         coalesce(t.fax_date <= to_timestamp(1735689600 - k.days * 86400), false) AS expired
  FROM v_fax_files t LEFT JOIN tiers k ON k.domain_uuid = t.domain_uuid
  UNION ALL
  SELECT 'v_fax_logs' AS target, CASE WHEN t.fax_date <= TIMESTAMPTZ '9999-12-31 23:59:59.999999+00' THEN CAST(timezone('UTC', t.fax_date) AS DATE) END AS day,
         coalesce(t.fax_date <= to_timestamp(1735689600 - k.days * 86400), false) AS expired
  FROM v_fax_logs t LEFT JOIN tiers k ON k.domain_uuid = t.domain_uuid
  UNION ALL
  SELECT 'v_voicemail_messages' AS target, CASE WHEN t.created_epoch <= 253402300799 THEN CAST(timezone('UTC', to_timestamp(t.created_epoch)) AS DATE) END AS day,
         coalesce(t.created_epoch <= 1735689600 - k.days * 86400, false) AS expired
  FROM v_voicemail_messages t LEFT JOIN tiers k ON k.domain_uuid = t.domain_uuid
)
SELECT target, day, count(*) AS "rows", sum(CASE WHEN expired THEN 1 ELSE 0 END) AS expired,
       count(*) = sum(CASE WHEN expired THEN 1 ELSE 0 END) AS emptied
FROM flagged GROUP BY target, day
