-- uses: fct_trips
WITH billed AS (
    SELECT vendor_name, payment_type_description,
           [fare_amount, extra_amount, mta_tax_amount, tip_amount, tolls_amount,
            improvement_surcharge_amount, congestion_surcharge_amount, airport_fee_amount, total_amount] AS amounts,
           (2 * total_amount - list_sum(amounts))::DECIMAL(38, 2) AS gap_amount,
           count(*) OVER (PARTITION BY vendor_name, payment_type_description) AS segment_trips
    FROM fct_trips
)
SELECT vendor_name, payment_type_description, gap_amount, count(*) AS trip_count,
       count(*) FILTER (list_count(amounts) < 9) AS trips_with_null_charge, sum(gap_amount) AS total_gap,
       count(*) / max(segment_trips) AS segment_share
FROM billed
WHERE gap_amount <> 0
GROUP BY ALL
