-- uses: plans.published_trips
WITH routes AS (
    SELECT
        date_trunc('month', trip_date)::DATE AS trip_month, pickup_borough AS borough,
        pickup_location_id, dropoff_location_id, pickup_zone, dropoff_zone, count(*) AS trip_count
    FROM published_trips
    WHERE trip_date IS NOT NULL AND pickup_zone_sk IS NOT NULL AND dropoff_zone_sk IS NOT NULL
    GROUP BY ALL
)
SELECT
    trip_month, borough,
    (row_number() OVER (
        PARTITION BY trip_month, borough ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id
    ))::INTEGER AS route_rank,
    pickup_location_id, dropoff_location_id, pickup_zone, dropoff_zone, trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY trip_month, borough) AS borough_share
FROM routes
QUALIFY route_rank <= 5
