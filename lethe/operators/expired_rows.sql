-- Fax log rows the daily scoped delete removes, each once.
WITH scope AS (
  SELECT domain_uuid, domain_name FROM v_domains
  WHERE domain_name IS NOT NULL
    AND domain_name NOT IN ('aa-dental.voice.test', 'bb-legal.voice.test',
                            'cc-motors.voice.test', 'dd-school.voice.test')
)
SELECT l.* FROM v_fax_logs l
WHERE l.fax_date <= to_timestamp(1727913600) AND l.domain_uuid IN (SELECT domain_uuid FROM scope)
