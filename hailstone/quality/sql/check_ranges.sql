-- NaN is greater than infinity, and so outside every range.
-- uses: stage_weather, dim_dates, fct_trips
-- uses: daily_zone_performance, daily_weather_trip_summary, hourly_demand_patterns
WITH bounded(relation_name, column_name, low, high, found) AS (
    SELECT 'stage_weather', 'precipitation_mm', 0, 'inf'::DOUBLE, list(precipitation_mm) FROM stage_weather
    UNION ALL SELECT 'stage_weather', 'snowfall_cm', 0, 'inf'::DOUBLE, list(snowfall_cm) FROM stage_weather
    UNION ALL SELECT 'stage_weather', 'wind_speed_max_kmh', 0, 'inf'::DOUBLE, list(wind_speed_max_kmh)
              FROM stage_weather
    UNION ALL SELECT 'dim_dates', 'iso_day_of_week', 1, 7, list(iso_day_of_week) FROM dim_dates
    UNION ALL SELECT 'fct_trips', 'pickup_hour', 0, 23, list(pickup_hour) FROM fct_trips
    UNION ALL SELECT 'hourly_demand_patterns', 'iso_day_of_week', 1, 7, list(iso_day_of_week)
              FROM hourly_demand_patterns
    UNION ALL SELECT 'hourly_demand_patterns', 'pickup_hour', 0, 23, list(pickup_hour) FROM hourly_demand_patterns
    UNION ALL SELECT 'hourly_demand_patterns', 'trip_count', 1, 'inf'::DOUBLE, list(trip_count)
              FROM hourly_demand_patterns
    UNION ALL SELECT 'daily_zone_performance', 'trip_count', 1, 'inf'::DOUBLE, list(trip_count)
              FROM daily_zone_performance
    UNION ALL SELECT 'daily_weather_trip_summary', 'trip_count', 1, 'inf'::DOUBLE, list(trip_count)
              FROM daily_weather_trip_summary
)
SELECT relation_name, column_name, ifnull(list_count(found), 0) AS values_checked,
       ifnull(len([v FOR v IN found IF v < low OR v > high]), 0) AS violations,
       list_min([v FOR v IN found IF NOT isnan(v)]) AS min_value,
       list_max([v FOR v IN found IF NOT isnan(v)]) AS max_value
FROM bounded
