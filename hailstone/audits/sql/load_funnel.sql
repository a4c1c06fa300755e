-- uses: judged_records, validated_trips
WITH fates AS (
    SELECT r.*, CASE WHEN NOT is_valid THEN 'rejected'
                     WHEN r.source_file <> survivor.source_file THEN 'other file'
                     WHEN row_number() OVER (PARTITION BY trip_id, r.source_file, is_valid) > 1 THEN 'same file'
                     ELSE 'kept' END AS fate
    FROM judged_records r LEFT JOIN validated_trips survivor USING (trip_id)
)
SELECT source_file, vendor_name, count(*) AS raw_rows, count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'same file') AS same_file_duplicates,
       count(*) FILTER (fate = 'other file') AS cross_file_duplicates,
       count(*) FILTER (fate = 'kept') AS kept_rows,
       ifnull(sum(total_amount) FILTER (fate = 'kept'), 0) AS kept_revenue
FROM fates
GROUP BY ALL
