-- uses: stage_trips, stage_weather, dim_zones, dim_dates, fct_trips
-- uses: daily_zone_performance, daily_weather_trip_summary, hourly_demand_patterns
WITH keys(relation_name, parts) AS (
    SELECT 'stage_weather', [observation_date::TEXT] FROM stage_weather
    UNION ALL SELECT 'dim_zones', [location_id::TEXT] FROM dim_zones
    UNION ALL SELECT 'dim_dates', [date_day::TEXT] FROM dim_dates
    UNION ALL SELECT 'fct_trips', [trip_id] FROM fct_trips
    UNION ALL SELECT 'daily_weather_trip_summary', [date_day::TEXT] FROM daily_weather_trip_summary
    UNION ALL SELECT 'daily_zone_performance', [pickup_date::TEXT, pickup_location_id::TEXT]
              FROM daily_zone_performance
    UNION ALL SELECT 'hourly_demand_patterns', [iso_day_of_week::TEXT, pickup_hour::TEXT]
              FROM hourly_demand_patterns
    UNION ALL SELECT 'zone_draft', [locationid::TEXT] FROM zone_draft
    UNION ALL SELECT 'stage_trips', [vendor_id::TEXT, pickup_at::TEXT, dropoff_at::TEXT, pickup_location_id::TEXT,
                                     dropoff_location_id::TEXT, total_amount::TEXT] FROM stage_trips
), counts AS (
    SELECT relation_name, list_count(parts) < len(parts) AS has_null, count(*) AS n
    FROM keys GROUP BY relation_name, parts
    UNION ALL
    SELECT unnest(['stage_weather', 'dim_zones', 'dim_dates', 'fct_trips', 'daily_weather_trip_summary',
                   'daily_zone_performance', 'hourly_demand_patterns', 'zone_draft', 'stage_trips']), true, 0
)
SELECT relation_name, sum(n)::BIGINT AS row_count, (sum(n) FILTER (has_null))::BIGINT AS null_key_rows,
       count(*) FILTER (n > 1) AS repeated_keys, row_count - count(*) FILTER (n > 0) AS surplus_rows,
       repeated_keys = 0 AS is_grain, is_grain AND null_key_rows = 0 AS is_primary_key
FROM counts
GROUP BY relation_name
