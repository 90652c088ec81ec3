-- One rule from raw text ('90', 'all', the four long-tier tenants excluded): what it removes.
WITH scope AS (
  SELECT domain_uuid, domain_name FROM v_domains
  WHERE domain_name IS NOT NULL
    AND domain_name NOT IN ('aa-dental.voice.test', 'bb-legal.voice.test',
                            'cc-motors.voice.test', 'dd-school.voice.test')
),
keys AS (SELECT DISTINCT domain_uuid FROM scope),
rec AS (SELECT * FROM v_call_recordings WHERE call_recording_date <= to_timestamp(1727913600) AND domain_uuid IN (SELECT domain_uuid FROM keys)),
cdr AS (SELECT * FROM v_xml_cdr WHERE start_stamp <= to_timestamp(1727913600) AND domain_uuid IN (SELECT domain_uuid FROM keys)),
fax AS (SELECT * FROM v_fax_files WHERE fax_date <= to_timestamp(1727913600) AND domain_uuid IN (SELECT domain_uuid FROM keys)),
faxlog AS (SELECT * FROM v_fax_logs WHERE fax_date <= to_timestamp(1727913600) AND domain_uuid IN (SELECT domain_uuid FROM keys)),
msg AS (SELECT * FROM v_voicemail_messages WHERE created_epoch <= 1727913600 AND domain_uuid IN (SELECT domain_uuid FROM keys)),
calls AS (
  SELECT call_recording_path || '/' || call_recording_name AS path FROM rec
  WHERE call_recording_path IS NOT NULL AND call_recording_name IS NOT NULL
  UNION SELECT record_path || '/' || record_name FROM cdr WHERE record_path IS NOT NULL AND record_name IS NOT NULL
),
patterns AS (
  SELECT DISTINCT '/var/lib/freeswitch/storage/voicemail/default/' || s.domain_name || '/' || b.voicemail_id AS dir,
         m.voicemail_message_uuid AS token
  FROM msg m JOIN scope s ON s.domain_uuid = m.domain_uuid
  JOIN v_voicemails b ON b.voicemail_uuid = m.voicemail_uuid AND b.voicemail_id IS NOT NULL
),
vm AS (
  SELECT DISTINCT f.host, f.dir, f.name FROM patterns p JOIN file_inventory f ON f.dir = p.dir
  WHERE p.dir <> '' AND p.token <> '' AND f.is_file AND NOT f.is_link
    AND NOT starts_with(f.name, '.') AND contains(f.name, p.token)
),
logs AS (
  SELECT * FROM file_inventory WHERE dir = '/var/log/freeswitch' AND is_file AND NOT is_link
    AND name LIKE 'freeswitch.log.%' ESCAPE '\' AND mtime <= to_timestamp(1727913600)
)
SELECT 'v_call_recordings' AS target, (SELECT count(*) FROM rec) AS expired, 'ok' AS status
UNION ALL SELECT 'v_xml_cdr', (SELECT count(*) FROM cdr), 'ok'
UNION ALL SELECT 'v_fax_files', (SELECT count(*) FROM fax), 'ok'
UNION ALL SELECT 'v_fax_logs', (SELECT count(*) FROM faxlog), 'ok'
UNION ALL SELECT 'v_voicemail_messages', (SELECT count(*) FROM msg), 'ok'
UNION ALL SELECT 'calls', (SELECT count(*) FROM calls), 'ok'
UNION ALL SELECT 'fax', (SELECT count(DISTINCT fax_file_path) FROM fax WHERE fax_file_path IS NOT NULL), 'ok'
UNION ALL SELECT 'voicemail', (SELECT count(*) FROM vm), 'ok'
UNION ALL SELECT 'logs', (SELECT count(*) FROM logs), 'ok'
