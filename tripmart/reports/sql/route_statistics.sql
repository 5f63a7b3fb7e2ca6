-- uses: jobs.valid_trips
SELECT
    pickup_location_id, dropoff_location_id,
    count(*) AS trip_count,
    count(DISTINCT vendor_id) AS vendor_count,
    sum(total_amount) AS revenue,
    avg(trip_distance) AS avg_distance,
    quantile_cont(trip_duration_min, 0.5) FILTER (trip_duration_min > 0) AS median_minutes,
    quantile_cont(trip_duration_min, 0.9) FILTER (trip_duration_min > 0) AS p90_minutes
FROM valid_trips
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY ALL
