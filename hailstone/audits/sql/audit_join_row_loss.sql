-- uses: fct_trips, dim_dates
SELECT join_name, key_text, count(*) AS lost_trips, sum(total_amount) AS lost_revenue
FROM (
    SELECT 'pickup_zone', pickup_location_id::TEXT, total_amount
    FROM fct_trips ANTI JOIN zone_draft ON locationid = pickup_location_id
    UNION ALL
    SELECT 'dropoff_zone', dropoff_location_id::TEXT, total_amount
    FROM fct_trips ANTI JOIN zone_draft ON locationid = dropoff_location_id
    UNION ALL
    SELECT 'calendar', pickup_date::TEXT, total_amount FROM fct_trips ANTI JOIN dim_dates ON date_day = pickup_date
    UNION ALL
    SELECT 'weather', pickup_date::TEXT, total_amount
    FROM fct_trips ANTI JOIN weather_daily ON observation_date = pickup_date
) lost(join_name, key_text, total_amount)
GROUP BY ALL
