-- Tenant rows no name list can name, with the first reason.
SELECT domain_uuid, domain_name,
       CASE WHEN domain_name IS NULL THEN 'null_name'
            WHEN NOT regexp_full_match(domain_name, '[A-Za-z0-9.-]+') THEN 'bad_characters'
            WHEN domain_name = 'all' THEN 'keyword' END AS reason
FROM v_domains
WHERE domain_name IS NULL OR NOT regexp_full_match(domain_name, '[A-Za-z0-9.-]+') OR domain_name = 'all'
