-- uses: plans.trip_copies
SELECT pickup_location_id, dropoff_location_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM trip_copies
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY pickup_location_id, dropoff_location_id
QUALIFY approx_rows * 500 >= total_rows
