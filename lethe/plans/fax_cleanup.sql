-- Fax cleanup manifest: distinct stored fax paths of fax rows expiring under the daily scope.
WITH scope AS (
  SELECT domain_uuid, domain_name FROM v_domains
  WHERE domain_name IS NOT NULL
    AND domain_name NOT IN ('aa-dental.voice.test', 'bb-legal.voice.test',
                            'cc-motors.voice.test', 'dd-school.voice.test')
)
SELECT DISTINCT f.fax_file_path AS path
FROM v_fax_files f
WHERE f.fax_date <= to_timestamp(1727913600) AND f.fax_file_path IS NOT NULL
  AND f.domain_uuid IN (SELECT domain_uuid FROM scope)
