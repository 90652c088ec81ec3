-- Rows and columns read from each retention input.
SELECT 'policy_tiers' AS "table", (SELECT count(*) FROM policy_tiers) AS "rows", 5 AS columns
UNION ALL SELECT 'v_domains', (SELECT count(*) FROM v_domains), 4
UNION ALL SELECT 'v_call_recordings', (SELECT count(*) FROM v_call_recordings), 7
UNION ALL SELECT 'v_xml_cdr', (SELECT count(*) FROM v_xml_cdr), 15
UNION ALL SELECT 'v_fax_files', (SELECT count(*) FROM v_fax_files), 10
UNION ALL SELECT 'v_fax_logs', (SELECT count(*) FROM v_fax_logs), 10
UNION ALL SELECT 'v_voicemails', (SELECT count(*) FROM v_voicemails), 6
UNION ALL SELECT 'v_voicemail_messages', (SELECT count(*) FROM v_voicemail_messages), 10
UNION ALL SELECT 'file_inventory', (SELECT count(*) FROM file_inventory), 7
