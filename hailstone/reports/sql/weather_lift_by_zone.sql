-- uses: fct_trips, daily_weather_trip_summary
WITH figures AS (
    SELECT locationid AS location_id, weather_condition, count(DISTINCT date_day) AS day_count,
           count(trip_id) AS trips, avg(average_speed_mph) AS avg_speed_mph
    FROM (SELECT locationid, unnest((SELECT list(date_day) FROM daily_weather_trip_summary)) AS date_day
          FROM zone_lookup)
    JOIN daily_weather_trip_summary USING (date_day)
    LEFT JOIN fct_trips ON pickup_date = date_day AND pickup_location_id = locationid
    WHERE weather_condition <> 'Unknown'
    GROUP BY ALL
)
SELECT f.location_id, f.weather_condition, f.day_count, f.trips AS trip_count, f.trips / f.day_count AS trips_per_day,
       trips_per_day / (dry.trips / dry.day_count) AS lift, f.avg_speed_mph
FROM figures f
LEFT JOIN figures dry ON dry.location_id = f.location_id AND dry.weather_condition = 'Dry' AND dry.trips > 0
