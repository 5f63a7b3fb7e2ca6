-- uses: plans.silver_trips
WITH shares AS (
    SELECT batch_id, column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY batch_id, column_name) AS share
    FROM (
        SELECT
            batch_id, time_block, fare_category, passenger_count::VARCHAR AS passenger_count,
            payment_type::VARCHAR AS payment_type, pickup_location_id::VARCHAR AS pickup_location_id
        FROM silver_trips
    ) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (time_block, fare_category, passenger_count, payment_type, pickup_location_id)
    )
    GROUP BY batch_id, column_name, value
), pairs AS (
    SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch_id FROM shares GROUP BY batch_id
), compared AS (
    SELECT
        pairs.batch_id, column_name, previous_batch_id, value,
        max(share) FILTER (shares.batch_id = pairs.batch_id) AS share_now,
        max(share) FILTER (shares.batch_id = previous_batch_id) AS share_before
    FROM pairs JOIN shares ON shares.batch_id IN (pairs.batch_id, previous_batch_id)
    WHERE previous_batch_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    batch_id, column_name, previous_batch_id,
    sum(abs(coalesce(share_now, 0) - coalesce(share_before, 0))) / 2 AS drift,
    count(*) - count(share_before) AS new_values,
    count(*) - count(share_now) AS lost_values
FROM compared
GROUP BY ALL
