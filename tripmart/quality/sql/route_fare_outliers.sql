-- uses: jobs.valid_trips
SELECT
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount,
    count(*) OVER route AS route_trips,
    median(fare_amount) OVER route AS median_fare,
    fare_amount / median_fare AS fare_ratio
FROM valid_trips
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND isfinite(fare_amount) AND fare_amount > 0
WINDOW route AS (PARTITION BY pickup_location_id, dropoff_location_id)
QUALIFY route_trips >= 5 AND fare_amount::DECIMAL(30, 9) > 3 * median_fare::DECIMAL(30, 9)
