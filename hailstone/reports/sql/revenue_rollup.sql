-- uses: fct_trips
SELECT MAP {0: 'zone', 1: 'borough', 3: 'month', 7: 'all'}[grouping(pickup_month, pickup_borough, pickup_location_id)]
           AS rollup_level,
       pickup_month, pickup_borough, pickup_location_id, count(*) AS trip_count,
       ifnull(sum(fare_amount), 0) AS fare_amount,
       ifnull(sum(extra_amount), 0) AS extra_amount,
       ifnull(sum(mta_tax_amount), 0) AS mta_tax_amount,
       ifnull(sum(tip_amount), 0) AS tip_amount,
       ifnull(sum(tolls_amount), 0) AS tolls_amount,
       ifnull(sum(improvement_surcharge_amount), 0) AS improvement_surcharge_amount,
       ifnull(sum(congestion_surcharge_amount), 0) AS congestion_surcharge_amount,
       ifnull(sum(airport_fee_amount), 0) AS airport_fee_amount,
       ifnull(sum(total_amount), 0) AS total_amount
FROM (SELECT *, date_trunc('month', pickup_date)::DATE AS pickup_month FROM fct_trips)
GROUP BY ROLLUP (pickup_month, pickup_borough, pickup_location_id)
