-- uses: plans.published_trips
SELECT
    trip_date, vendor_name, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
    passenger_count, trip_distance, fare_amount, tip_amount, total_amount
FROM published_trips
ORDER BY trip_date DESC, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11
LIMIT 50
