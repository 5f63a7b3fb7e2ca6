-- uses: plans.published_trips
SELECT
    (3 - grouping(trip_month) - grouping(borough) - grouping(payment_type_name))::INTEGER AS rollup_level,
    trip_month, borough, payment_type_name,
    count(*) AS trip_count,
    sum(total_amount) AS revenue,
    sum(tip_amount) FILTER (can_tip) / sum(fare_amount) FILTER (can_tip) AS tip_rate
FROM (
    SELECT
        *, date_trunc('month', trip_date)::DATE AS trip_month, pickup_borough AS borough,
        tip_amount IS NOT NULL AND fare_amount > 0 AS can_tip
    FROM published_trips
)
GROUP BY ROLLUP (trip_month, borough, payment_type_name)
HAVING trip_count > 0
