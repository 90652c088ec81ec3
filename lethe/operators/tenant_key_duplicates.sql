-- Tenant keys on two or more rows, with their distinct names in byte order.
SELECT domain_uuid, count(*) AS "rows",
       list_sort(list_distinct(list(domain_name) FILTER (WHERE domain_name IS NOT NULL))) AS names
FROM v_domains GROUP BY domain_uuid HAVING count(*) >= 2
