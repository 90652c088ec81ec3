-- Distinct paths of call recordings expiring under the daily 90-day scope.
WITH scope AS (
  SELECT domain_uuid, domain_name FROM v_domains
  WHERE domain_name IS NOT NULL
    AND domain_name NOT IN ('aa-dental.voice.test', 'bb-legal.voice.test',
                            'cc-motors.voice.test', 'dd-school.voice.test')
)
SELECT DISTINCT r.call_recording_path || '/' || r.call_recording_name AS path
FROM v_call_recordings r
WHERE r.call_recording_date <= to_timestamp(1727913600)
  AND r.call_recording_path IS NOT NULL AND r.call_recording_name IS NOT NULL
  AND r.domain_uuid IN (SELECT domain_uuid FROM scope)
