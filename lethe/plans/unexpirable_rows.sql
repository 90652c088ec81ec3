-- Fact rows no rule can remove at the snapshot instant, by first reason.
WITH {{rule_tiers}},
reasons AS (
  SELECT 'v_call_recordings' AS "table",
    CASE WHEN t.call_recording_date IS NULL THEN 'null_time'
         WHEN t.domain_uuid IS NULL THEN 'null_tenant'
         WHEN t.domain_uuid NOT IN (SELECT domain_uuid FROM v_domains) THEN 'unknown_tenant'
         WHEN t.domain_uuid NOT IN (SELECT domain_uuid FROM tiers) THEN 'no_period'
         WHEN t.call_recording_date > to_timestamp(1735689600) THEN 'future_time'
    END AS reason
  FROM v_call_recordings t
  UNION ALL
  SELECT 'v_xml_cdr' AS "table",
    CASE WHEN t.start_stamp IS NULL THEN 'null_time'
         WHEN t.domain_uuid IS NULL THEN 'null_tenant'
         WHEN t.domain_uuid NOT IN (SELECT domain_uuid FROM v_domains) THEN 'unknown_tenant'
         WHEN t.domain_uuid NOT IN (SELECT domain_uuid FROM tiers) THEN 'no_period'
         WHEN t.start_stamp > to_timestamp(1735689600) THEN 'future_time'
    END AS reason
  FROM v_xml_cdr t
  UNION ALL
  SELECT 'v_fax_files' AS "table",
    CASE WHEN t.fax_date IS NULL THEN 'null_time'
         WHEN t.domain_uuid IS NULL THEN 'null_tenant'
         WHEN t.domain_uuid NOT IN (SELECT domain_uuid FROM v_domains) THEN 'unknown_tenant'
         WHEN t.domain_uuid NOT IN (SELECT domain_uuid FROM tiers) THEN 'no_period'
         WHEN t.fax_date > to_timestamp(1735689600) THEN 'future_time'
    END AS reason
  FROM v_fax_files t
  UNION ALL
  SELECT 'v_fax_logs' AS "table",
    CASE WHEN t.fax_date IS NULL THEN 'null_time'
         WHEN t.domain_uuid IS NULL THEN 'null_tenant'
         WHEN t.domain_uuid NOT IN (SELECT domain_uuid FROM v_domains) THEN 'unknown_tenant'
         WHEN t.domain_uuid NOT IN (SELECT domain_uuid FROM tiers) THEN 'no_period'
         WHEN t.fax_date > to_timestamp(1735689600) THEN 'future_time'
    END AS reason
  FROM v_fax_logs t
  UNION ALL
  SELECT 'v_voicemail_messages' AS "table",
    CASE WHEN t.created_epoch IS NULL THEN 'null_time'
         WHEN t.domain_uuid IS NULL THEN 'null_tenant'
         WHEN t.domain_uuid NOT IN (SELECT domain_uuid FROM v_domains) THEN 'unknown_tenant'
         WHEN t.domain_uuid NOT IN (SELECT domain_uuid FROM tiers) THEN 'no_period'
         WHEN t.created_epoch > 1735689600 THEN 'future_time'
    END AS reason
  FROM v_voicemail_messages t
)
SELECT "table", reason, count(*) AS "rows" FROM reasons WHERE reason IS NOT NULL GROUP BY "table", reason
