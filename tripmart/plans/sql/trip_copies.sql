-- Every delivered row in the shape of a silver trip.
SELECT
    vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    coalesce(pickup_location_id, pu_location_id) AS pickup_location_id,
    coalesce(dropoff_location_id, do_location_id) AS dropoff_location_id,
    rate_code_id, payment_type, fare_amount,
    coalesce(surcharge, extra) AS extra,
    tip_amount, tolls_amount, total_amount, batch_id, loaded_at, source_file,
    pickup_datetime::DATE AS trip_date,
    hour(pickup_datetime)::INTEGER AS pickup_hour,
    round(date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime)) / 60, 2)
        AS trip_duration_min,
    CASE
        WHEN pickup_hour BETWEEN 5 AND 8 THEN 'EARLY_MORNING'
        WHEN pickup_hour BETWEEN 9 AND 11 THEN 'MORNING'
        WHEN pickup_hour BETWEEN 12 AND 14 THEN 'AFTERNOON'
        WHEN pickup_hour BETWEEN 15 AND 17 THEN 'EVENING'
        WHEN pickup_hour BETWEEN 18 AND 20 THEN 'NIGHT'
        ELSE 'LATE_NIGHT'
    END AS time_block,
    CASE
        WHEN fare_amount <= 0 THEN 'ZERO_OR_NEGATIVE'
        WHEN fare_amount <= 10 THEN 'LOW'
        WHEN fare_amount <= 30 THEN 'MEDIUM'
        WHEN fare_amount <= 60 THEN 'HIGH'
        ELSE 'PREMIUM'
    END AS fare_category
FROM raw_trips
