-- Rows each table would lose under scope all, for each candidate period.
WITH periods AS (SELECT * FROM (VALUES (0), (30), (60), (90), (180), (365), (730)) AS v(days))
SELECT p.days, 'v_call_recordings' AS target,
         (SELECT count(*) FROM v_call_recordings t WHERE t.call_recording_date <= to_timestamp(1735689600 - p.days * 86400) AND t.domain_uuid IN (SELECT domain_uuid FROM v_domains)) AS expired
  FROM periods p
UNION ALL
SELECT p.days, 'v_xml_cdr' AS target,
         (SELECT count(*) FROM v_xml_cdr t WHERE t.start_stamp <= to_timestamp(1735689600 - p.days * 86400) AND t.domain_uuid IN (SELECT domain_uuid FROM v_domains)) AS expired
  FROM periods p
UNION ALL
SELECT p.days, 'v_fax_files' AS target,
         (SELECT count(*) FROM v_fax_files t WHERE t.fax_date <= to_timestamp(1735689600 - p.days * 86400) AND t.domain_uuid IN (SELECT domain_uuid FROM v_domains)) AS expired
  FROM periods p
UNION ALL
SELECT p.days, 'v_fax_logs' AS target,
         (SELECT count(*) FROM v_fax_logs t WHERE t.fax_date <= to_timestamp(1735689600 - p.days * 86400) AND t.domain_uuid IN (SELECT domain_uuid FROM v_domains)) AS expired
  FROM periods p
UNION ALL
SELECT p.days, 'v_voicemail_messages' AS target,
         (SELECT count(*) FROM v_voicemail_messages t WHERE t.created_epoch <= 1735689600 - p.days * 86400 AND t.domain_uuid IN (SELECT domain_uuid FROM v_domains)) AS expired
  FROM periods p
