-- uses: plans.keyed_trips
WITH measures AS (
    SELECT
        batches.batch_id,
        count(fact.batch_id) FILTER (date_key IS NULL) AS fact_trips_no_null_date_key,
        count(fact.batch_id) FILTER (vendor_sk IS NULL) AS fact_trips_no_null_vendor_sk,
        abs(count(fact.batch_id) - (SELECT count(*) FROM silver_trips WHERE batch_id = batches.batch_id))
            AS fact_trips_row_count_matches_silver,
        count(*) FILTER (copy_no = 2) AS fact_trips_no_duplicates,
        count(*) FILTER (fare_amount = 0 AND total_amount > 0) AS fact_trips_no_zero_fares,
        count(*) FILTER (trip_distance > 200) AS fact_trips_no_impossible_distance,
        count(*) FILTER (passenger_count = 0) AS fact_trips_no_zero_passengers,
        count(*) FILTER (trip_date > DATE '2019-12-31') AS fact_trips_no_future_dates,
        count(*) FILTER (fare_amount < 0) AS fact_trips_no_negative_fares,
        (SELECT count(*) FROM (SELECT 1 FROM dim_vendor_scd2 GROUP BY vendor_id HAVING max(is_current) < 1))
            AS dim_vendor_scd2_has_current
    FROM (SELECT DISTINCT batch_id FROM raw_trips) AS batches
    LEFT JOIN (
        SELECT *, row_number() OVER (
            PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
        ) AS copy_no
        FROM keyed_trips
    ) AS fact ON fact.batch_id = batches.batch_id
    GROUP BY batches.batch_id
)
SELECT *, if(result_value = 0, 'PASS', 'FAIL') AS status
FROM (UNPIVOT measures ON COLUMNS(* EXCLUDE (batch_id)) INTO NAME test_name VALUE result_value)
