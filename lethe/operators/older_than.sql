-- Call records at or before the 90-day cutoff, with no tenant test.
SELECT * FROM v_xml_cdr WHERE start_stamp <= to_timestamp(1727913600)
