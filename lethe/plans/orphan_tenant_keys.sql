-- Tenant keys fact rows use that no tenant row has, with row counts per table.
SELECT "table", domain_uuid, count(*) AS "rows" FROM (
  SELECT 'v_call_recordings' AS "table", domain_uuid FROM v_call_recordings
  UNION ALL SELECT 'v_xml_cdr', domain_uuid FROM v_xml_cdr
  UNION ALL SELECT 'v_fax_files', domain_uuid FROM v_fax_files
  UNION ALL SELECT 'v_fax_logs', domain_uuid FROM v_fax_logs
  UNION ALL SELECT 'v_voicemail_messages', domain_uuid FROM v_voicemail_messages
) f
WHERE domain_uuid IS NOT NULL AND domain_uuid NOT IN (SELECT domain_uuid FROM v_domains)
GROUP BY "table", domain_uuid
