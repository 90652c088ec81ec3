-- Every (pattern, listed file) pairing for messages expiring under the daily scope.
WITH scope AS (
  SELECT domain_uuid, domain_name FROM v_domains
  WHERE domain_name IS NOT NULL
    AND domain_name NOT IN ('aa-dental.voice.test', 'bb-legal.voice.test',
                            'cc-motors.voice.test', 'dd-school.voice.test')
),
patterns AS (
  SELECT DISTINCT '/var/lib/freeswitch/storage/voicemail/default/' || s.domain_name || '/' || b.voicemail_id AS dir,
         m.voicemail_message_uuid AS token
  FROM v_voicemail_messages m
  JOIN scope s ON s.domain_uuid = m.domain_uuid
  JOIN v_voicemails b ON b.voicemail_uuid = m.voicemail_uuid AND b.voicemail_id IS NOT NULL
  WHERE m.created_epoch <= 1727913600
),
matches AS (
  SELECT DISTINCT p.dir, p.token, f.host, f.name
  FROM patterns p JOIN file_inventory f ON f.dir = p.dir
  WHERE p.dir IS NOT NULL AND p.dir <> '' AND p.token IS NOT NULL AND p.token <> ''
    AND f.is_file AND NOT f.is_link AND NOT starts_with(f.name, '.')
    AND contains(f.name, p.token)
)
SELECT dir, token, host, name FROM matches
