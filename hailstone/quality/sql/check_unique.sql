-- uses: fct_trips, judged_records
SELECT *, count(*) AS row_count
FROM (
    SELECT 'fct_trips', 'trip_id', trip_id FROM fct_trips
    UNION ALL SELECT 'stage_trips', 'trip_id', trip_id FROM judged_records
    UNION ALL SELECT 'zone_draft', 'locationid', locationid::TEXT FROM zone_draft
    UNION ALL SELECT 'zone_lookup', 'zone_name', zone_name FROM zone_lookup
) checked(relation_name, column_name, value_text)
GROUP BY ALL
HAVING count(value_text) > 1
