-- uses: plans.silver_trips
SELECT time_block, (row_number() OVER (ORDER BY time_block))::INTEGER AS time_block_sk
FROM silver_trips
GROUP BY time_block
