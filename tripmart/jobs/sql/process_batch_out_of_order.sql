-- uses: jobs.routed_csv_trips
WITH final AS (
    SELECT * FROM routed_csv_trips QUALIFY row_number() OVER (PARTITION BY trip ORDER BY preference) = 1
), earlier AS (
    SELECT * FROM routed_csv_trips WHERE batch_id <> 'batch_04'
    QUALIFY row_number() OVER (PARTITION BY trip ORDER BY preference) = 1
)
SELECT
    final.vendor_id, final.pickup_datetime, final.dropoff_datetime, final.pickup_location_id,
    final.dropoff_location_id, final.batch_id, final.total_amount, final.destination,
    earlier.batch_id AS old_batch_id, earlier.total_amount AS old_total_amount, earlier.destination AS old_destination,
    (SELECT count(*) FROM earlier WHERE destination = 'GOOD') AS served_before,
    CASE
        WHEN EXISTS (FROM final WHERE batch_id = 'batch_04' AND destination = 'GOOD')
            THEN (SELECT count(*) FROM final WHERE destination = 'GOOD')
        ELSE (SELECT count(*) FROM earlier WHERE destination = 'GOOD')
    END AS served_after
FROM final LEFT JOIN earlier USING (trip)
