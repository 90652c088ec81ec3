-- Call records paired with each included tenant row of the same key.
SELECT c.xml_cdr_uuid, c.domain_uuid, d.domain_name, c.start_stamp
FROM v_xml_cdr c JOIN v_domains d ON d.domain_uuid = c.domain_uuid
WHERE d.domain_name IN ('aa-dental.voice.test', 'bb-legal.voice.test')
