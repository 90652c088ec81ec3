-- Rows, listed files and bytes of deleted tenants, for rows at least 90 days old.
WITH gone AS (
  SELECT domain_uuid, call_recording_path || '/' || call_recording_name AS path, NULL AS box, NULL AS token
  FROM v_call_recordings WHERE call_recording_date <= to_timestamp(1735689600 - 90 * 86400)
  UNION ALL SELECT domain_uuid, record_path || '/' || record_name, NULL, NULL
  FROM v_xml_cdr WHERE start_stamp <= to_timestamp(1735689600 - 90 * 86400)
  UNION ALL SELECT domain_uuid, fax_file_path, NULL, NULL
  FROM v_fax_files WHERE fax_date <= to_timestamp(1735689600 - 90 * 86400)
  UNION ALL SELECT domain_uuid, NULL, NULL, NULL
  FROM v_fax_logs WHERE fax_date <= to_timestamp(1735689600 - 90 * 86400)
  UNION ALL SELECT domain_uuid, NULL, voicemail_uuid, voicemail_message_uuid
  FROM v_voicemail_messages WHERE created_epoch <= 1735689600 - 90 * 86400
),
lost AS (
  SELECT * FROM gone
  WHERE domain_uuid IS NOT NULL AND domain_uuid NOT IN (SELECT domain_uuid FROM v_domains WHERE domain_uuid IS NOT NULL)
),
listed AS (SELECT host, dir, name, size_bytes FROM file_inventory WHERE is_file AND NOT is_link),
boxed AS (
  SELECT *, regexp_extract(dir, '^/var/lib/freeswitch/storage/voicemail/default/[^/]+/(.*)$', 1, 's') AS box
  FROM listed WHERE regexp_matches(dir, '^/var/lib/freeswitch/storage/voicemail/default/[^/]+/')
),
files AS (
  SELECT l.domain_uuid, f.* FROM lost l JOIN listed f ON f.dir || '/' || f.name = l.path
  UNION
  SELECT l.domain_uuid, f.host, f.dir, f.name, f.size_bytes
  FROM lost l JOIN v_voicemails v ON v.voicemail_uuid = l.box JOIN boxed f ON f.box = v.voicemail_id
  WHERE l.token <> '' AND NOT starts_with(f.name, '.') AND contains(f.name, l.token)
)
SELECT domain_uuid, r.rows, coalesce(f.files, 0) AS files, CAST(coalesce(f.bytes, 0) AS BIGINT) AS bytes
FROM (SELECT domain_uuid, count(*) AS rows FROM lost GROUP BY domain_uuid) r
LEFT JOIN (SELECT domain_uuid, count(*) AS files, sum(size_bytes) AS bytes FROM files GROUP BY domain_uuid) f
USING (domain_uuid)
