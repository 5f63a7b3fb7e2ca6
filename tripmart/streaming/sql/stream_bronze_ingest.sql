SELECT
    batch_id, source_file,
    count(*) AS row_count,
    count(*) FILTER (pu_location_id IS NOT NULL OR do_location_id IS NOT NULL OR surcharge IS NOT NULL) AS legacy_rows,
    coalesce(round(TRY_CAST(sum(total_amount) AS DECIMAL(38, 6)), 2)::DOUBLE, sum(total_amount)) AS total_amount,
    max(loaded_at) AS last_loaded_at
FROM raw_trips
GROUP BY ALL
