-- uses: jobs.valid_trips
SELECT
    trip_date, pickup_location_id,
    count(*) AS total_trips,
    sum(total_amount) AS total_revenue,
    count(DISTINCT batch_id)::INTEGER AS batch_count,
    max(batch_id) AS last_batch_id
FROM valid_trips
GROUP BY ALL
