-- uses: fct_trips, reversed_charges, near_duplicate_clusters
SELECT pickup_date, count(*) AS trip_count, sum(total_amount) AS total_revenue,
       count(*) FILTER (is_refunded) AS refunded_trips,
       sum(if(is_refunded, total_amount, 0)) AS refunded_revenue,
       count(*) FILTER (is_resent) AS resent_trips, sum(if(is_resent, total_amount, 0)) AS resent_revenue,
       sum(if(is_refunded OR is_resent, 0, total_amount)) AS net_revenue
FROM (
    SELECT t.*, refund_rows IS NOT NULL AS is_refunded, refund_rows IS NULL AND is_surplus IS TRUE AS is_resent
    FROM fct_trips t LEFT JOIN reversed_charges USING (trip_id) LEFT JOIN near_duplicate_clusters USING (trip_id)
)
GROUP BY pickup_date
