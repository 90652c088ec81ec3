-- Distinct recording paths named by call records expiring under the daily scope.
WITH scope AS (
  SELECT domain_uuid, domain_name FROM v_domains
  WHERE domain_name IS NOT NULL
    AND domain_name NOT IN ('aa-dental.voice.test', 'bb-legal.voice.test',
                            'cc-motors.voice.test', 'dd-school.voice.test')
)
SELECT DISTINCT c.record_path || '/' || c.record_name AS path
FROM v_xml_cdr c
WHERE c.start_stamp <= to_timestamp(1727913600)
  AND c.record_path IS NOT NULL AND c.record_name IS NOT NULL
  AND c.domain_uuid IN (SELECT domain_uuid FROM scope)
