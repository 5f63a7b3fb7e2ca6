-- uses: raw_trips=plans.csv_rows, plans.judged_copies
-- Every typed CSV line with its destination and its rank among the copies of its trip.
SELECT *, if(failed_rules = '', 'GOOD', 'QUARANTINE') AS destination,
    (vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id)::VARCHAR AS trip,
    rank() OVER (
        PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
        ORDER BY loaded_at, passenger_count, trip_distance, rate_code_id, payment_type, fare_amount, extra,
            tip_amount, tolls_amount, total_amount, source_file
    ) AS preference
FROM judged_copies
