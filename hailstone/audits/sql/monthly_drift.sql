-- uses: stage_trips
WITH shares AS (
    SELECT source_file, column_name, value,
           count(*) / sum(count(*)) OVER (PARTITION BY source_file, column_name) AS share
    FROM stage_trips UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (vendor_id, rate_code_id, payment_type_id, passenger_count, pickup_location_id))
    GROUP BY source_file, column_name, value
), pairs AS (
    SELECT source_file AS later, lag(source_file) OVER (ORDER BY source_file) AS earlier
    FROM stage_trips GROUP BY source_file QUALIFY earlier IS NOT NULL
), compared AS (
    SELECT later, earlier, column_name, value, ifnull(max(share) FILTER (source_file = later), 0) AS now,
           ifnull(max(share) FILTER (source_file = earlier), 0) AS was
    FROM pairs JOIN shares ON source_file IN (later, earlier)
    GROUP BY ALL
)
SELECT later AS source_file, column_name, earlier AS previous_file, sum(abs(now - was)) / 2 AS drift,
       count(*) FILTER (was = 0) AS new_values, count(*) FILTER (now = 0) AS lost_values
FROM compared
GROUP BY ALL
