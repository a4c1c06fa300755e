-- uses: fct_trips
SELECT pickup_date, pickup_location_id, count(*) AS trip_count,
       count(*) FILTER (payment_type_id = 1) / count(*) AS card_share,
       avg(tip_percentage) AS avg_tip_percentage,
       avg(tip_percentage) FILTER (payment_type_id = 1) AS avg_card_tip_percentage,
       avg_card_tip_percentage - avg_tip_percentage AS understated_by
FROM fct_trips
GROUP BY pickup_date, pickup_location_id
