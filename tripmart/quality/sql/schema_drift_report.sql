-- uses: plans.csv_fields
WITH headers AS (
    SELECT
        batch_id, source_file,
        [lower(name) FOR name IN fields] AS names,
        list_sort(list_distinct(names)) AS present,
        list_sort([
            'vendor_id', 'pickup_datetime', 'dropoff_datetime', 'passenger_count', 'trip_distance',
            'pickup_location_id', 'dropoff_location_id', 'rate_code_id', 'payment_type', 'fare_amount', 'extra',
            'mta_tax', 'tip_amount', 'tolls_amount', 'total_amount', 'congestion_surcharge'
        ]) AS documented,
        ['pu_location_id', 'do_location_id', 'surcharge'] AS legacy
    FROM csv_fields
    WHERE is_header
), described AS (
    SELECT
        batch_id, source_file,
        len(names)::INTEGER AS header_fields,
        array_to_string([name FOR name IN documented IF name NOT IN present], ',') AS missing_columns,
        array_to_string([name FOR name IN present IF name IN legacy], ',') AS legacy_columns,
        array_to_string([name FOR name IN present IF name NOT IN documented AND name NOT IN legacy], ',')
            AS unknown_columns,
        array_to_string([name FOR name IN present IF len([1 FOR other IN names IF other = name]) > 1], ',')
            AS repeated_columns
    FROM headers
)
SELECT
    described.*,
    count(line.fields) AS data_lines,
    count(*) FILTER (len(line.fields) < header_fields) AS short_lines,
    count(*) FILTER (len(line.fields) > header_fields) AS long_lines
FROM described
LEFT JOIN (SELECT * FROM csv_fields WHERE NOT is_header) AS line USING (batch_id, source_file)
GROUP BY ALL
