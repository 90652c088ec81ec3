-- Call recordings that stay after the daily scoped delete.
WITH scope AS (
  SELECT domain_uuid, domain_name FROM v_domains
  WHERE domain_name IS NOT NULL
    AND domain_name NOT IN ('aa-dental.voice.test', 'bb-legal.voice.test',
                            'cc-motors.voice.test', 'dd-school.voice.test')
)
SELECT r.* FROM v_call_recordings r
WHERE NOT coalesce(r.call_recording_date <= to_timestamp(1727913600) AND r.domain_uuid IN (SELECT domain_uuid FROM scope), false)
