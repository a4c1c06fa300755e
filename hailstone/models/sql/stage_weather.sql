-- The daily observations. Definitions over fetched weather replace this one.
SELECT * FROM weather_daily
