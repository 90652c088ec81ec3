-- Logs cleanup: rotated logs old enough for the shortest period among rules in force.
WITH {{rule_tiers}}
SELECT host, dir, name, size_bytes, mtime FROM file_inventory
WHERE dir = '/var/log/freeswitch' AND is_file AND NOT is_link
  AND name LIKE 'freeswitch.log.%' ESCAPE '\'
  AND mtime <= to_timestamp(1735689600 - (SELECT days FROM min_period) * 86400)
