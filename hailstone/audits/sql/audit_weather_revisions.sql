-- uses: ingest_weather_responses
WITH fetches AS (
    SELECT *, (fetched_at, response_id, day_index) AS turn,
           {'rain': precipitation_mm,
            'others': [temperature_max_c, temperature_min_c, snowfall_cm, wind_speed_max_kmh],
            'condition': list_position([snowfall_cm > 0, precipitation_mm >= 5, precipitation_mm > 0,
                                        precipitation_mm IS NOT NULL, true], true)} AS weather
    FROM ingest_weather_responses
), days AS (
    SELECT site, observation_date, count(*) AS n,
           first(weather ORDER BY turn) AS was, last(weather ORDER BY turn) AS now
    FROM fetches GROUP BY ALL
)
SELECT site, date_trunc('month', observation_date)::DATE AS observation_month, count(*) AS day_count,
       count(*) FILTER (n > 1) AS refetched_days, count(*) FILTER (was IS DISTINCT FROM now) AS revised_days,
       count(*) FILTER (was.condition <> now.condition) AS reclassified_days,
       max(abs(now.rain - was.rain)) AS largest_precipitation_change_mm
FROM days
GROUP BY ALL
