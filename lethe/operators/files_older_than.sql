-- Regular files at least 90 whole days old.
SELECT * FROM file_inventory
WHERE is_file AND NOT is_link AND mtime <= to_timestamp(1727913600)
