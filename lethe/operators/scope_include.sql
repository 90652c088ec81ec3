-- Tenant rows named by the include list.
SELECT * FROM v_domains WHERE domain_name IN ('aa-dental.voice.test', 'bb-legal.voice.test')
