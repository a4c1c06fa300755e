-- The labels and their limits are the warehouse's fixed weather conditions.
-- uses: daily_trip_totals, dim_dates, stage_weather
SELECT date_day, day_name, is_weekend, temperature_max_c, temperature_min_c, precipitation_mm, snowfall_cm,
       CASE WHEN snowfall_cm > 0 THEN 'Snow'
            WHEN precipitation_mm >= 5 THEN 'Heavy rain'
            WHEN precipitation_mm > 0 THEN 'Light rain'
            WHEN precipitation_mm IS NOT NULL THEN 'Dry'
            ELSE 'Unknown' END AS weather_condition,
       totals.* EXCLUDE (pickup_date)
FROM dim_dates
JOIN daily_trip_totals totals ON pickup_date = date_day
LEFT JOIN stage_weather ON observation_date = date_day
