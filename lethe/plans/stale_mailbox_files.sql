-- Listed files directly in a mailbox folder that belongs to no current mailbox.
WITH current_dirs AS (
  SELECT DISTINCT '/var/lib/freeswitch/storage/voicemail/default/' || d.domain_name || '/' || b.voicemail_id AS dir
  FROM v_voicemails b JOIN v_domains d ON d.domain_uuid = b.domain_uuid
  WHERE b.voicemail_id IS NOT NULL AND d.domain_name IS NOT NULL
)
SELECT host, dir, name, size_bytes, mtime FROM file_inventory
WHERE is_file AND NOT is_link
  AND regexp_full_match(dir, '/var/lib/freeswitch/storage/voicemail/default/[^/]+/[^/]+')
  AND dir NOT IN (SELECT dir FROM current_dirs)
