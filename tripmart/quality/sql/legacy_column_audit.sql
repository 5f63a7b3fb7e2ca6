SELECT
    batch_id, 'pu_location_id' AS legacy_column, 'pickup_location_id' AS current_column,
    count(pu_location_id) FILTER (pickup_location_id IS NULL) AS legacy_only_rows,
    count(*) FILTER (pu_location_id = pickup_location_id) AS agreeing_rows,
    count(*) FILTER (pu_location_id <> pickup_location_id) AS clashing_rows
FROM raw_trips
GROUP BY batch_id
UNION ALL
SELECT
    batch_id, 'do_location_id' AS legacy_column, 'dropoff_location_id' AS current_column,
    count(do_location_id) FILTER (dropoff_location_id IS NULL) AS legacy_only_rows,
    count(*) FILTER (do_location_id = dropoff_location_id) AS agreeing_rows,
    count(*) FILTER (do_location_id <> dropoff_location_id) AS clashing_rows
FROM raw_trips
GROUP BY batch_id
UNION ALL
SELECT
    batch_id, 'surcharge' AS legacy_column, 'extra' AS current_column,
    count(surcharge) FILTER (extra IS NULL) AS legacy_only_rows,
    count(*) FILTER (surcharge = extra) AS agreeing_rows,
    count(*) FILTER (surcharge <> extra) AS clashing_rows
FROM raw_trips
GROUP BY batch_id
