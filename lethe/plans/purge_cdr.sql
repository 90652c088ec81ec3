-- v_xml_cdr after the daily scope's expired rows are deleted.
WITH scope AS (
  SELECT domain_uuid, domain_name FROM v_domains
  WHERE domain_name IS NOT NULL
    AND domain_name NOT IN ('aa-dental.voice.test', 'bb-legal.voice.test',
                            'cc-motors.voice.test', 'dd-school.voice.test')
)
SELECT t.* FROM v_xml_cdr t
WHERE NOT coalesce(t.start_stamp <= to_timestamp(1727913600) AND t.domain_uuid IN (SELECT domain_uuid FROM scope), false)
