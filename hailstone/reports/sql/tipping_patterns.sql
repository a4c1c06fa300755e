-- uses: fct_trips
SELECT segment_type, segment_value, count(*) AS trip_count, avg((tip_amount > 0)::INTEGER) AS tipped_share,
       avg(tip_percentage) AS avg_tip_percentage, sum(tip_amount) AS total_tips,
       100 * sum(tip_amount) / sum(fare_amount) AS pooled_tip_percentage
FROM (
    SELECT *, unnest(['borough', 'zone', 'hour', 'rate']) AS segment_type,
           unnest([pickup_borough, pickup_location_id::TEXT, pickup_hour::TEXT, rate_code_description]) AS segment_value
    FROM fct_trips WHERE payment_type_id = 1 AND fare_amount > 0
)
GROUP BY ALL
