-- uses: jobs.valid_trips
SELECT trip_date, coalesce(round(TRY_CAST(amount AS DECIMAL(38, 6)), 2)::DOUBLE, amount) AS revenue
FROM (SELECT trip_date, sum(total_amount) AS amount FROM valid_trips GROUP BY trip_date)
ORDER BY trip_date
