-- uses: fct_trips, hourly_demand_patterns, weather_effects
WITH peak AS (
    SELECT * FROM hourly_demand_patterns ORDER BY trip_count DESC, iso_day_of_week, pickup_hour LIMIT 1
)
SELECT count(*) AS trip_count, ifnull(sum(total_amount), 0) AS total_revenue,
       (SELECT pickup_location_id FROM fct_trips WHERE pickup_location_id IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_zone_id,
       (SELECT iso_day_of_week FROM peak) AS peak_iso_day,
       (SELECT pickup_hour FROM peak) AS peak_hour,
       avg(tip_percentage) FILTER (payment_type_id = 1) AS avg_card_tip_percentage,
       (SELECT ratio_to_dry FROM weather_effects WHERE weather_condition = 'Heavy rain') AS heavy_rain_ratio,
       (SELECT ratio_to_dry FROM weather_effects WHERE weather_condition = 'Snow') AS snow_ratio
FROM fct_trips
