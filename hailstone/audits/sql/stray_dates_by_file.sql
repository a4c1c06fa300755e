-- uses: judged_records
SELECT source_file,
       date_diff('month', TRY_CAST(regexp_extract(source_file, '^trips_(\d{4}-\d\d)\.parquet$', 1) || '-01' AS DATE),
                 pickup_at)::INTEGER AS month_offset,
       count(*) AS row_count, count(*) FILTER (is_valid) AS valid_rows,
       min(pickup_at) AS first_pickup_at, max(pickup_at) AS last_pickup_at
FROM judged_records
GROUP BY ALL
