-- uses: plans.silver_trips, plans.dim_taxi_zone
SELECT borough, window_start, window_start + INTERVAL 60 MINUTE AS window_end, count(*) AS trip_count
FROM (
    SELECT
        borough,
        time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM silver_trips JOIN dim_taxi_zone ON location_id = pickup_location_id
    WHERE trip_date <= DATE '2019-12-31'
)
GROUP BY ALL
