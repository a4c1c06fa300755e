-- uses: fct_trips
WITH repeated AS (
    SELECT unnest(['pickup', 'dropoff']) AS zone_role, locationid AS location_id, count(*) AS right_rows
    FROM zone_draft GROUP BY locationid HAVING count(locationid) > 1
), ends AS (
    SELECT unnest(['pickup', 'dropoff']) AS zone_role,
           unnest([pickup_location_id, dropoff_location_id]) AS location_id, total_amount
    FROM fct_trips
)
SELECT zone_role, location_id, count(total_amount) AS left_rows, right_rows,
       left_rows * (right_rows - 1) AS extra_rows,
       (ifnull(sum(total_amount), 0) * (right_rows - 1))::DECIMAL(38, 2) AS extra_revenue
FROM repeated LEFT JOIN ends USING (zone_role, location_id)
GROUP BY zone_role, location_id, right_rows
