-- uses: plans.trip_copies
SELECT *, count(*) OVER trip AS copy_count
FROM trip_copies
WINDOW trip AS (PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id)
QUALIFY row_number() OVER (
    trip
    ORDER BY loaded_at, passenger_count, trip_distance, rate_code_id, payment_type, fare_amount, extra,
        tip_amount, tolls_amount, total_amount, batch_id, source_file
) = 1
