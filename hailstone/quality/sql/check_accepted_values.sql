SELECT column_name, value_text, count(*) AS row_count, count(DISTINCT filename) AS file_count
FROM (
    SELECT 'vendorid', vendorid::TEXT, filename FROM yellow_trips WHERE vendorid NOT IN (1, 2, 6, 7)
    UNION ALL
    SELECT 'ratecodeid', ratecodeid::TEXT, filename FROM yellow_trips WHERE ratecodeid NOT BETWEEN 1 AND 6
    UNION ALL
    SELECT 'payment_type', payment_type::TEXT, filename FROM yellow_trips WHERE payment_type NOT BETWEEN 0 AND 6
    UNION ALL
    SELECT 'store_and_fwd_flag', store_and_fwd_flag, filename FROM yellow_trips
    WHERE store_and_fwd_flag NOT IN ('Y', 'N')
) unlisted(column_name, value_text, filename)
GROUP BY ALL
