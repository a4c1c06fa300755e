-- Rounding to nine places keeps a sum of means that is exactly on a limit from falling beside it.
WITH records AS (
    SELECT vendorid, date_trunc('hour', tpep_pickup_datetime) AS hour, filename
    FROM (FROM yellow_trips UNION ALL BY NAME FROM trips_patchy)
), watched AS (
    SELECT unnest(range(month, month + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS hour
    FROM (SELECT DISTINCT strptime(filename, 'trips_%Y-%m.parquet') AS month
          FROM records WHERE regexp_full_match(filename, 'trips_[0-9]{4}-(0[1-9]|1[0-2])\.parquet'))
), hourly AS (
    SELECT vendorid, hour, count(filename) AS sent,
           avg(sent) OVER (PARTITION BY vendorid, isodow(hour), hour(hour)) AS usual
    FROM (SELECT DISTINCT vendorid FROM records WHERE vendorid IS NOT NULL)
    CROSS JOIN watched
    LEFT JOIN records USING (vendorid, hour)
    GROUP BY vendorid, hour
), silent AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY vendorid ORDER BY hour)) AS silence
    FROM (SELECT *, sum(sent) OVER (PARTITION BY hour) AS all_sent, sum(usual) OVER (PARTITION BY hour) AS all_usual
          FROM hourly)
    WHERE sent = 0
)
SELECT vendorid AS vendor_id, min(hour) AS outage_start, count(*) AS silent_hours, sum(usual) AS expected_rows,
       sum(all_sent)::BIGINT AS other_rows, sum(all_usual - usual) AS other_expected_rows
FROM silent
GROUP BY vendorid, silence
HAVING round(expected_rows, 9) >= 10 AND other_rows > 0 AND 2 * other_rows >= round(other_expected_rows, 9)
