-- uses: jobs.valid_trips
SELECT
    trip_date, pickup_location_id,
    count(*) AS total_trips,
    coalesce(round(TRY_CAST(sum(total_amount) AS DECIMAL(38, 6)), 2)::DOUBLE, sum(total_amount)) AS total_revenue
FROM valid_trips
GROUP BY ALL
