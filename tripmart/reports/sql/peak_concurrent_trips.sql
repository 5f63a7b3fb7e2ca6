-- uses: plans.published_trips
WITH events AS (
    SELECT pickup_borough AS borough, unnest([pickup_datetime, dropoff_datetime]) AS instant, unnest([1, -1]) AS step
    FROM published_trips
    WHERE pickup_zone_sk IS NOT NULL AND dropoff_datetime > pickup_datetime
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY borough ORDER BY instant) AS under_way FROM events
)
SELECT borough, instant::DATE AS trip_date, under_way::BIGINT AS peak_trips, instant AS peak_at
FROM levels
WHERE step = 1
QUALIFY row_number() OVER (PARTITION BY borough, trip_date ORDER BY under_way DESC, instant) = 1
