WITH documents AS (
    SELECT response_id, site, fetched_at,
           [if(json_valid(payload), payload, '{}')::JSON -> ('$.daily.' || name)
            FOR name IN ['time', 'temperature_2m_max', 'temperature_2m_min', 'precipitation_sum',
                         'snowfall_sum', 'wind_speed_10m_max']] AS found
    FROM weather_responses
    WHERE http_status = 200
), complete AS (
    SELECT *, [TRY_CAST(part AS JSON[]) FOR part IN found] AS arrays
    FROM documents
    WHERE len([1 FOR part IN found IF json_type(part) = 'ARRAY']) = 6
), usable AS (
    SELECT *, unnest(range(list_min([len(entries) FOR entries IN arrays]))) + 1 AS place
    FROM complete
    WHERE len(arrays[1]) = len([1 FOR day IN arrays[1]
                                IF regexp_full_match(day::TEXT, '"\d{4}-\d\d-\d\d"')
                                   AND TRY_CAST(day ->> '$' AS DATE) IS NOT NULL])
      AND len([1 FOR entry IN flatten(arrays[2:])
               IF json_type(entry) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')]) = 0
)
SELECT response_id, (place - 1)::INTEGER AS day_index, site, fetched_at,
       (arrays[1][place] ->> '$')::DATE AS observation_date,
       arrays[2][place]::DOUBLE AS temperature_max_c, arrays[3][place]::DOUBLE AS temperature_min_c,
       arrays[4][place]::DOUBLE AS precipitation_mm, arrays[5][place]::DOUBLE AS snowfall_cm,
       arrays[6][place]::DOUBLE AS wind_speed_max_kmh
FROM usable
