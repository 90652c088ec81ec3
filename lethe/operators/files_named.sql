-- Regular files directly in the log folder named like rotated switch logs.
SELECT * FROM file_inventory
WHERE dir = '/var/log/freeswitch' AND is_file AND NOT is_link
  AND name LIKE 'freeswitch.log.%' ESCAPE '\'
