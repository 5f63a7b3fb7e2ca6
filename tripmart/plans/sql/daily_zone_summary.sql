-- uses: plans.silver_trips
SELECT trip_date, pickup_location_id, count(*) AS total_trips, sum(total_amount) AS total_revenue
FROM silver_trips
GROUP BY ALL
