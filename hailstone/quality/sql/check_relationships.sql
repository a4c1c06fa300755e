-- uses: fct_trips, daily_zone_performance, dim_dates
SELECT *, count(*) AS orphan_rows
FROM (
    SELECT 'fct_trips', 'pickup_location_id', pickup_location_id::TEXT
    FROM fct_trips ANTI JOIN zone_lookup ON locationid = pickup_location_id
    UNION ALL
    SELECT 'fct_trips', 'dropoff_location_id', dropoff_location_id::TEXT
    FROM fct_trips ANTI JOIN zone_lookup ON locationid = dropoff_location_id
    UNION ALL
    SELECT 'fct_trips', 'pickup_date', pickup_date::TEXT
    FROM fct_trips ANTI JOIN dim_dates ON date_day = pickup_date
    UNION ALL
    SELECT 'daily_zone_performance', 'pickup_location_id', pickup_location_id::TEXT
    FROM daily_zone_performance ANTI JOIN zone_lookup ON locationid = pickup_location_id
) orphans(relation_name, column_name, value_text)
WHERE value_text IS NOT NULL
GROUP BY ALL
