-- uses: plans.silver_trips
WITH successors AS (
    SELECT *
    FROM trip_copies
    WHERE batch_id <> 'batch_04'
    QUALIFY row_number() OVER (
        PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
        ORDER BY loaded_at, passenger_count, trip_distance, rate_code_id, payment_type, fare_amount, extra,
            tip_amount, tolls_amount, total_amount, batch_id, source_file
    ) = 1
)
SELECT
    gone.vendor_id, gone.pickup_datetime, gone.dropoff_datetime, gone.pickup_location_id, gone.dropoff_location_id,
    gone.total_amount AS old_total_amount,
    if(successor.batch_id IS NULL, 'REMOVED', 'REPLACED') AS outcome,
    successor.batch_id AS new_batch_id,
    successor.loaded_at AS new_loaded_at,
    successor.total_amount AS new_total_amount
FROM silver_trips AS gone
LEFT JOIN successors AS successor
    ON successor.vendor_id IS NOT DISTINCT FROM gone.vendor_id
    AND successor.pickup_datetime IS NOT DISTINCT FROM gone.pickup_datetime
    AND successor.dropoff_datetime IS NOT DISTINCT FROM gone.dropoff_datetime
    AND successor.pickup_location_id IS NOT DISTINCT FROM gone.pickup_location_id
    AND successor.dropoff_location_id IS NOT DISTINCT FROM gone.dropoff_location_id
WHERE gone.batch_id = 'batch_04'
