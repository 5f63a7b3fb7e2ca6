-- uses: jobs.valid_trips
WITH days AS (
    SELECT pickup_location_id, trip_date, count(*) AS trips, sum(total_amount) AS amount FROM valid_trips GROUP BY ALL
), weeks AS (
    SELECT
        today.pickup_location_id, today.trip_date, today.amount,
        sum(earlier.trips) FILTER (today.trip_date - earlier.trip_date < 7) AS trips,
        sum(earlier.amount) FILTER (today.trip_date - earlier.trip_date < 7) AS this_week,
        sum(earlier.amount) FILTER (today.trip_date - earlier.trip_date >= 7) AS prior_week
    FROM days AS today JOIN days AS earlier USING (pickup_location_id)
    WHERE today.trip_date - earlier.trip_date BETWEEN 0 AND 13
    GROUP BY ALL
)
SELECT
    pickup_location_id, trip_date,
    coalesce(round(TRY_CAST(amount AS DECIMAL(38, 6)), 2)::DOUBLE, amount, 0) AS revenue,
    trips::BIGINT AS trips_7d,
    coalesce(round(TRY_CAST(this_week AS DECIMAL(38, 6)), 2)::DOUBLE, this_week, 0) AS revenue_7d,
    coalesce(round(TRY_CAST(prior_week AS DECIMAL(38, 6)), 2)::DOUBLE, prior_week, 0) AS prior_revenue_7d,
    revenue_7d / nullif(prior_revenue_7d, 0) AS week_ratio
FROM weeks
