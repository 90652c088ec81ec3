-- Messages expiring under the daily scope that leave no file, by first reason.
WITH scope AS (
  SELECT domain_uuid, domain_name FROM v_domains
  WHERE domain_name IS NOT NULL
    AND domain_name NOT IN ('aa-dental.voice.test', 'bb-legal.voice.test',
                            'cc-motors.voice.test', 'dd-school.voice.test')
),
expiring AS (
  SELECT m.* FROM v_voicemail_messages m
  WHERE m.created_epoch <= 1727913600 AND m.domain_uuid IN (SELECT domain_uuid FROM scope)
),
patterns AS (
  SELECT DISTINCT '/var/lib/freeswitch/storage/voicemail/default/' || s.domain_name || '/' || b.voicemail_id AS dir,
         m.voicemail_message_uuid AS token
  FROM expiring m
  JOIN scope s ON s.domain_uuid = m.domain_uuid
  JOIN v_voicemails b ON b.voicemail_uuid = m.voicemail_uuid AND b.voicemail_id IS NOT NULL
),
matched AS (
  SELECT DISTINCT p.token FROM patterns p JOIN file_inventory f ON f.dir = p.dir
  WHERE p.dir IS NOT NULL AND p.dir <> '' AND p.token <> ''
    AND f.is_file AND NOT f.is_link AND NOT starts_with(f.name, '.') AND contains(f.name, p.token)
),
classified AS (
  SELECT CASE
           WHEN NOT EXISTS (SELECT 1 FROM v_voicemails b WHERE b.voicemail_uuid = m.voicemail_uuid) THEN 'missing_mailbox'
           WHEN NOT EXISTS (SELECT 1 FROM v_voicemails b WHERE b.voicemail_uuid = m.voicemail_uuid
                            AND b.voicemail_id IS NOT NULL) THEN 'null_mailbox_id'
           WHEN NOT EXISTS (SELECT 1 FROM scope s WHERE s.domain_uuid = m.domain_uuid
                            AND s.domain_name IS NOT NULL) THEN 'null_tenant_name'
           WHEN m.voicemail_message_uuid NOT IN (SELECT token FROM matched) THEN 'no_file'
         END AS reason
  FROM expiring m
)
SELECT reason, count(*) AS messages FROM classified WHERE reason IS NOT NULL GROUP BY reason
