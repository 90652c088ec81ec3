-- Stored recording and fax files that no row names, on any host.
WITH named AS (
  SELECT call_recording_path || '/' || call_recording_name AS path FROM v_call_recordings
  WHERE call_recording_path IS NOT NULL AND call_recording_name IS NOT NULL
  UNION
  SELECT record_path || '/' || record_name FROM v_xml_cdr
  WHERE record_path IS NOT NULL AND record_name IS NOT NULL
  UNION
  SELECT fax_file_path FROM v_fax_files WHERE fax_file_path IS NOT NULL
)
SELECT host, dir, name, size_bytes, mtime FROM file_inventory
WHERE is_file AND NOT is_link
  AND (starts_with(dir, '/var/lib/freeswitch/recordings/') OR dir = '/var/lib/freeswitch/recordings'
       OR starts_with(dir, '/var/lib/freeswitch/storage/fax/') OR dir = '/var/lib/freeswitch/storage/fax')
  AND dir || '/' || name NOT IN (SELECT path FROM named)
