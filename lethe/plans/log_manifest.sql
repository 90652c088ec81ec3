-- Rotated switch logs at least 90 whole days old.
SELECT host, dir, name, size_bytes, mtime FROM file_inventory
WHERE dir = '/var/log/freeswitch' AND is_file AND NOT is_link
  AND name LIKE 'freeswitch.log.%' ESCAPE '\'
  AND mtime <= to_timestamp(1735689600 - 90 * 86400)
