-- uses: jobs.valid_trips
WITH unrounded AS (
    SELECT
        count(*) AS total_trips, sum(passenger_count)::BIGINT AS total_passengers, avg(fare_amount) AS fare,
        avg(trip_distance) AS distance, avg(tip_amount) AS tip, sum(total_amount) AS revenue
    FROM valid_trips
)
SELECT
    total_trips, total_passengers,
    coalesce(round(TRY_CAST(fare AS DECIMAL(38, 9)), 2)::DOUBLE, fare) AS avg_fare,
    coalesce(round(TRY_CAST(distance AS DECIMAL(38, 9)), 2)::DOUBLE, distance) AS avg_distance,
    coalesce(round(TRY_CAST(tip AS DECIMAL(38, 9)), 2)::DOUBLE, tip) AS avg_tip,
    coalesce(round(TRY_CAST(revenue AS DECIMAL(38, 6)), 0)::DOUBLE, revenue) AS total_revenue
FROM unrounded
