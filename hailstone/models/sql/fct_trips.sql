-- uses: traceable_trips
SELECT * EXCLUDE (source_file) FROM traceable_trips
