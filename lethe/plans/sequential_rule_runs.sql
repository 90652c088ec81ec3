-- Enabled rules run one after another in rule_id order, each on what earlier rules left:
-- every row, path and file is counted under the first rule that removes it.
WITH {{rule_tiers}},
key_rules AS (SELECT DISTINCT rule_id, domain_uuid, days FROM reach),
first_v_call_recordings AS (
  SELECT t.rid, min(r.rule_id) AS rule_id
  FROM (SELECT row_number() OVER () AS rid, * FROM v_call_recordings) t
  JOIN key_rules r ON r.domain_uuid = t.domain_uuid
  WHERE t.call_recording_date <= to_timestamp(1735689600 - r.days * 86400)
  GROUP BY t.rid
),
first_v_xml_cdr AS (
  SELECT t.rid, min(r.rule_id) AS rule_id
  FROM (SELECT row_number() OVER () AS rid, * FROM v_xml_cdr) t
  JOIN key_rules r ON r.domain_uuid = t.domain_uuid
  WHERE t.start_stamp <= to_timestamp(1735689600 - r.days * 86400)
  GROUP BY t.rid
),
first_v_fax_files AS (
  SELECT t.rid, min(r.rule_id) AS rule_id
  FROM (SELECT row_number() OVER () AS rid, * FROM v_fax_files) t
  JOIN key_rules r ON r.domain_uuid = t.domain_uuid
  WHERE t.fax_date <= to_timestamp(1735689600 - r.days * 86400)
  GROUP BY t.rid
),
first_v_fax_logs AS (
  SELECT t.rid, min(r.rule_id) AS rule_id
  FROM (SELECT row_number() OVER () AS rid, * FROM v_fax_logs) t
  JOIN key_rules r ON r.domain_uuid = t.domain_uuid
  WHERE t.fax_date <= to_timestamp(1735689600 - r.days * 86400)
  GROUP BY t.rid
),
first_v_voicemail_messages AS (
  SELECT t.rid, min(r.rule_id) AS rule_id
  FROM (SELECT row_number() OVER () AS rid, * FROM v_voicemail_messages) t
  JOIN key_rules r ON r.domain_uuid = t.domain_uuid
  WHERE t.created_epoch <= 1735689600 - r.days * 86400
  GROUP BY t.rid
),
numbered_rec AS (SELECT row_number() OVER () AS rid, * FROM v_call_recordings),
numbered_cdr AS (SELECT row_number() OVER () AS rid, * FROM v_xml_cdr),
numbered_fax AS (SELECT row_number() OVER () AS rid, * FROM v_fax_files),
numbered_msg AS (SELECT row_number() OVER () AS rid, * FROM v_voicemail_messages),
calls AS (
  SELECT DISTINCT f.rule_id, t.call_recording_path || '/' || t.call_recording_name AS path
  FROM first_v_call_recordings f JOIN numbered_rec t USING (rid)
  WHERE t.call_recording_path IS NOT NULL AND t.call_recording_name IS NOT NULL
  UNION
  SELECT DISTINCT f.rule_id, t.record_path || '/' || t.record_name
  FROM first_v_xml_cdr f JOIN numbered_cdr t USING (rid)
  WHERE t.record_path IS NOT NULL AND t.record_name IS NOT NULL
),
fax AS (
  SELECT DISTINCT f.rule_id, t.fax_file_path AS path
  FROM first_v_fax_files f JOIN numbered_fax t USING (rid) WHERE t.fax_file_path IS NOT NULL
),
vm_patterns AS (
  SELECT DISTINCT f.rule_id,
         '/var/lib/freeswitch/storage/voicemail/default/' || r.domain_name || '/' || b.voicemail_id AS dir,
         t.voicemail_message_uuid AS token
  FROM first_v_voicemail_messages f JOIN numbered_msg t USING (rid)
  JOIN reach r ON r.rule_id = f.rule_id AND r.domain_uuid = t.domain_uuid
  JOIN v_voicemails b ON b.voicemail_uuid = t.voicemail_uuid AND b.voicemail_id IS NOT NULL
),
vm AS (
  SELECT f.host, f.dir, f.name, min(p.rule_id) AS rule_id
  FROM vm_patterns p JOIN file_inventory f ON f.dir = p.dir
  WHERE p.dir IS NOT NULL AND p.dir <> '' AND p.token <> '' AND f.is_file AND NOT f.is_link
    AND NOT starts_with(f.name, '.') AND contains(f.name, p.token)
  GROUP BY f.host, f.dir, f.name
),
logs AS (
  SELECT l.host, l.dir, l.name, min(r.rule_id) AS rule_id
  FROM file_inventory l JOIN in_force r ON l.mtime <= to_timestamp(1735689600 - r.days * 86400)
  WHERE l.dir = '/var/log/freeswitch' AND l.is_file AND NOT l.is_link AND l.name LIKE 'freeswitch.log.%' ESCAPE '\'
  GROUP BY l.host, l.dir, l.name
),
counts AS (
  SELECT rule_id, 'v_call_recordings' AS target, count(*) AS n FROM first_v_call_recordings GROUP BY rule_id
  UNION ALL SELECT rule_id, 'v_xml_cdr', count(*) FROM first_v_xml_cdr GROUP BY rule_id
  UNION ALL SELECT rule_id, 'v_fax_files', count(*) FROM first_v_fax_files GROUP BY rule_id
  UNION ALL SELECT rule_id, 'v_fax_logs', count(*) FROM first_v_fax_logs GROUP BY rule_id
  UNION ALL SELECT rule_id, 'v_voicemail_messages', count(*) FROM first_v_voicemail_messages GROUP BY rule_id
  UNION ALL SELECT rule_id, 'calls', count(*) FROM calls GROUP BY rule_id
  UNION ALL SELECT rule_id, 'fax', count(*) FROM fax GROUP BY rule_id
  UNION ALL SELECT rule_id, 'voicemail', count(*) FROM vm GROUP BY rule_id
  UNION ALL SELECT rule_id, 'logs', count(*) FROM logs GROUP BY rule_id
),
targets AS (SELECT * FROM (VALUES ('v_call_recordings'), ('v_xml_cdr'), ('v_fax_files'), ('v_fax_logs'),
  ('v_voicemail_messages'), ('calls'), ('fax'), ('voicemail'), ('logs')) AS v(target))
SELECT v.rule_id, v.status, t.target,
       CASE WHEN v.status = 'ok' THEN coalesce(c.n, 0) ELSE 0 END AS expired
FROM validated v CROSS JOIN targets t
LEFT JOIN counts c ON c.rule_id = v.rule_id AND c.target = t.target
WHERE v.enabled
