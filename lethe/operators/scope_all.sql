-- Every tenant row.
SELECT * FROM v_domains
