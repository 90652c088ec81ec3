-- Tenant rows with a name, other than the excluded ones.
SELECT * FROM v_domains
WHERE domain_name IS NOT NULL
  AND domain_name NOT IN ('aa-dental.voice.test', 'bb-legal.voice.test', 'cc-motors.voice.test', 'dd-school.voice.test')
