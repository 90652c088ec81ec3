-- Full path of each call recording row with both a folder and a name.
SELECT call_recording_uuid, call_recording_path || '/' || call_recording_name AS path
FROM v_call_recordings
WHERE call_recording_path IS NOT NULL AND call_recording_name IS NOT NULL
