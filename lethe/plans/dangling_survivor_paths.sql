-- Surviving rows that still name a file the policy run removes.
WITH {{rule_tiers}},
exp_rec AS (SELECT t.* FROM v_call_recordings t JOIN tiers k ON k.domain_uuid = t.domain_uuid WHERE t.call_recording_date <= to_timestamp(1735689600 - k.days * 86400)),
exp_cdr AS (SELECT t.* FROM v_xml_cdr t JOIN tiers k ON k.domain_uuid = t.domain_uuid WHERE t.start_stamp <= to_timestamp(1735689600 - k.days * 86400)),
exp_fax AS (SELECT t.* FROM v_fax_files t JOIN tiers k ON k.domain_uuid = t.domain_uuid WHERE t.fax_date <= to_timestamp(1735689600 - k.days * 86400)),
exp_faxlog AS (SELECT t.* FROM v_fax_logs t JOIN tiers k ON k.domain_uuid = t.domain_uuid WHERE t.fax_date <= to_timestamp(1735689600 - k.days * 86400)),
exp_msg AS (SELECT t.* FROM v_voicemail_messages t JOIN tiers k ON k.domain_uuid = t.domain_uuid WHERE t.created_epoch <= 1735689600 - k.days * 86400),
calls_paths AS (
  SELECT call_recording_path || '/' || call_recording_name AS path FROM exp_rec
  WHERE call_recording_path IS NOT NULL AND call_recording_name IS NOT NULL
  UNION
  SELECT record_path || '/' || record_name FROM exp_cdr
  WHERE record_path IS NOT NULL AND record_name IS NOT NULL
),
fax_paths AS (SELECT DISTINCT fax_file_path AS path FROM exp_fax WHERE fax_file_path IS NOT NULL),
vm_patterns AS (
  SELECT DISTINCT '/var/lib/freeswitch/storage/voicemail/default/' || r.domain_name || '/' || b.voicemail_id AS dir,
         m.voicemail_message_uuid AS token, m.domain_uuid
  FROM v_voicemail_messages m
  JOIN row_tiers r ON r.domain_uuid = m.domain_uuid AND m.created_epoch <= 1735689600 - r.days * 86400
  JOIN v_voicemails b ON b.voicemail_uuid = m.voicemail_uuid AND b.voicemail_id IS NOT NULL
),
vm_matches AS (
  SELECT DISTINCT p.domain_uuid, f.host, f.dir, f.name
  FROM vm_patterns p JOIN file_inventory f ON f.dir = p.dir
  WHERE p.dir IS NOT NULL AND p.dir <> '' AND p.token <> ''
    AND f.is_file AND NOT f.is_link AND NOT starts_with(f.name, '.') AND contains(f.name, p.token)
),
vm_files AS (SELECT DISTINCT host, dir, name FROM vm_matches),
log_files AS (
  SELECT host, dir, name, size_bytes, mtime FROM file_inventory
  WHERE dir = '/var/log/freeswitch' AND is_file AND NOT is_link
    AND name LIKE 'freeswitch.log.%' ESCAPE '\'
    AND mtime <= to_timestamp(1735689600 - (SELECT days FROM min_period) * 86400)
),
manifest AS (
  SELECT 'calls' AS family, CAST(NULL AS VARCHAR) AS host, path FROM calls_paths
  UNION
  SELECT 'fax', CAST(NULL AS VARCHAR), path FROM fax_paths
  UNION
  SELECT 'voicemail', host, dir || '/' || name FROM vm_files
  UNION
  SELECT 'logs', host, dir || '/' || name FROM log_files
),
removed AS (SELECT path FROM calls_paths UNION SELECT path FROM fax_paths),
survivors AS (
  SELECT 'v_call_recordings' AS "table", r.call_recording_path || '/' || r.call_recording_name AS path
  FROM v_call_recordings r LEFT JOIN tiers k ON k.domain_uuid = r.domain_uuid
  WHERE NOT coalesce(r.call_recording_date <= to_timestamp(1735689600 - k.days * 86400), false)
  UNION ALL
  SELECT 'v_xml_cdr', c.record_path || '/' || c.record_name
  FROM v_xml_cdr c LEFT JOIN tiers k ON k.domain_uuid = c.domain_uuid
  WHERE NOT coalesce(c.start_stamp <= to_timestamp(1735689600 - k.days * 86400), false)
  UNION ALL
  SELECT 'v_fax_files', f.fax_file_path
  FROM v_fax_files f LEFT JOIN tiers k ON k.domain_uuid = f.domain_uuid
  WHERE NOT coalesce(f.fax_date <= to_timestamp(1735689600 - k.days * 86400), false)
)
SELECT "table", path, count(*) AS "rows" FROM survivors
WHERE path IN (SELECT path FROM removed)
GROUP BY "table", path
