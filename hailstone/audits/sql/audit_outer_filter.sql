-- uses: fct_trips
SELECT date_trunc('month', pickup_date)::DATE AS pickup_month, count(*) AS trip_count,
       count(*) FILTER (precipitation_mm < 5) AS kept_trips,
       count(*) FILTER (precipitation_mm >= 5) AS filtered_trips,
       count(observation_date) - count(precipitation_mm) AS null_measure_trips,
       count(*) - count(observation_date) AS unmatched_trips, unmatched_trips > 0 AS becomes_inner
FROM fct_trips LEFT JOIN weather_daily ON observation_date = pickup_date
GROUP BY 1
