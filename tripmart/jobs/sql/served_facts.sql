-- uses: raw_trips=plans.csv_rows, plans.published_trips
-- All columns but trip_fact_sk. Time blocks are numbered as of the last batch that was published.
WITH blocks AS (
    SELECT time_block, (row_number() OVER (ORDER BY time_block))::INTEGER AS time_block_sk
    FROM silver_trips
    WHERE batch_id <= (SELECT max(batch_id) FROM published_trips)
    GROUP BY time_block
)
SELECT
    date_key, vendor_sk, pickup_zone_sk, dropoff_zone_sk, rate_code_sk, payment_type_sk, blocks.time_block_sk,
    trip_date, passenger_count, trip_distance, fare_amount, extra, tip_amount, tolls_amount, total_amount
FROM published_trips JOIN blocks USING (time_block)
