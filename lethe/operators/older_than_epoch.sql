-- Voicemail messages created at or before the 90-day cutoff in epoch seconds.
SELECT * FROM v_voicemail_messages WHERE created_epoch <= 1727913600
