-- Storage folder of each numbered mailbox under each tenant row with its key.
SELECT b.voicemail_uuid, b.domain_uuid,
       '/var/lib/freeswitch/storage/voicemail/default/' || d.domain_name || '/' || b.voicemail_id AS dir
FROM v_voicemails b JOIN v_domains d ON d.domain_uuid = b.domain_uuid
WHERE b.voicemail_id IS NOT NULL
