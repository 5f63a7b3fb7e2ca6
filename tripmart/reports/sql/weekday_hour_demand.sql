-- uses: plans.published_trips
SELECT
    pickup_borough AS borough, dayname(trip_date) AS day_name, pickup_hour,
    count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS borough_share,
    60 * sum(trip_distance) FILTER (moving) / sum(trip_duration_min) FILTER (moving) AS avg_mph
FROM (SELECT *, trip_distance > 0 AND trip_duration_min > 0 AND trip_duration_min <= 180 AS moving FROM published_trips)
WHERE trip_date IS NOT NULL AND pickup_zone_sk IS NOT NULL
GROUP BY pickup_borough, day_name, pickup_hour
