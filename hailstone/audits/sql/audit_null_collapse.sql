-- uses: daily_weather_trip_summary, stage_trips
SELECT label_column, measure_column, label_value, count(*) - count(measure) AS missing_rows,
       count(measure) AS measured_rows, missing_rows / count(*) AS missing_share
FROM (
    SELECT 'weather_condition', 'precipitation_mm', weather_condition, precipitation_mm::TEXT
    FROM daily_weather_trip_summary
    UNION ALL SELECT 'weather_condition', 'snowfall_cm', weather_condition, snowfall_cm::TEXT
              FROM daily_weather_trip_summary
    UNION ALL SELECT 'vendor_name', 'vendor_id', vendor_name, vendor_id::TEXT FROM stage_trips
    UNION ALL SELECT 'rate_code_description', 'rate_code_id', rate_code_description, rate_code_id::TEXT
              FROM stage_trips
    UNION ALL SELECT 'payment_type_description', 'payment_type_id', payment_type_description, payment_type_id::TEXT
              FROM stage_trips
    UNION ALL SELECT 'is_store_and_forward', 'store_and_fwd_flag', if(store_and_fwd_flag = 'Y', 'true', 'false'),
                     store_and_fwd_flag FROM yellow_trips
) pairs(label_column, measure_column, label_value, measure)
GROUP BY label_column, measure_column, label_value
HAVING missing_rows > 0 AND measured_rows > 0
