-- Messages joined to their tenant rows (by the message's key) and their mailbox.
SELECT m.voicemail_message_uuid, m.domain_uuid, d.domain_name, m.voicemail_uuid, b.voicemail_id, m.created_epoch
FROM v_voicemail_messages m
JOIN v_domains d ON d.domain_uuid = m.domain_uuid
JOIN v_voicemails b ON b.voicemail_uuid = m.voicemail_uuid
