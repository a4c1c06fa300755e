-- uses: daily_weather_trip_summary
SELECT weather_condition, count(*) AS day_count, sum(days.trip_count)::BIGINT AS trip_count,
       sum(days.total_revenue) AS total_revenue, avg(days.trip_count) AS trips_per_day,
       avg(days.total_revenue) AS revenue_per_day,
       trips_per_day / (SELECT avg(trip_count) FROM daily_weather_trip_summary WHERE weather_condition = 'Dry')
           AS ratio_to_dry
FROM daily_weather_trip_summary days
GROUP BY weather_condition
