-- uses: traceable_trips over loaded_and_archived
SELECT * FROM traceable_trips_over_loaded_and_archived
