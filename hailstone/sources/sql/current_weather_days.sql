-- uses: ingest_weather_responses
SELECT DISTINCT ON (site, observation_date) * EXCLUDE (response_id, day_index, fetched_at), response_id, fetched_at
FROM ingest_weather_responses
ORDER BY site, observation_date, fetched_at DESC, response_id DESC, day_index DESC
