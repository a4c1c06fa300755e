-- uses: judged_records
SELECT * EXCLUDE (trip_id, _loaded_at, failed, is_valid), array_to_string(failed, ',') AS failed_rules
FROM judged_records
WHERE NOT is_valid
