-- Calls cleanup manifest: each distinct path and which table names it.
WITH scope AS (
  SELECT domain_uuid, domain_name FROM v_domains
  WHERE domain_name IS NOT NULL
    AND domain_name NOT IN ('aa-dental.voice.test', 'bb-legal.voice.test',
                            'cc-motors.voice.test', 'dd-school.voice.test')
),
rec AS (
  SELECT DISTINCT r.call_recording_path || '/' || r.call_recording_name AS path FROM v_call_recordings r
  WHERE r.call_recording_date <= to_timestamp(1727913600) AND r.call_recording_path IS NOT NULL
    AND r.call_recording_name IS NOT NULL AND r.domain_uuid IN (SELECT domain_uuid FROM scope)
),
cdr AS (
  SELECT DISTINCT c.record_path || '/' || c.record_name AS path FROM v_xml_cdr c
  WHERE c.start_stamp <= to_timestamp(1727913600) AND c.record_path IS NOT NULL AND c.record_name IS NOT NULL
    AND c.domain_uuid IN (SELECT domain_uuid FROM scope)
)
SELECT coalesce(rec.path, cdr.path) AS path,
       CASE WHEN rec.path IS NOT NULL AND cdr.path IS NOT NULL THEN 'both'
            WHEN rec.path IS NOT NULL THEN 'recording' ELSE 'cdr' END AS named_by
FROM rec FULL OUTER JOIN cdr ON rec.path = cdr.path
