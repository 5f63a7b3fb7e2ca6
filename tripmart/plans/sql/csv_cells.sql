-- uses: plans.csv_fields
-- One row per data line and trip column: its text, and that text in canonical form if it is readable.
WITH headers AS (
    SELECT batch_id, source_file, [lower(name) FOR name IN fields] AS names, unnest([
        ('vendor_id', 'BIGINT'), ('pickup_datetime', 'TIMESTAMP'), ('dropoff_datetime', 'TIMESTAMP'),
        ('passenger_count', 'INTEGER'), ('trip_distance', 'DOUBLE'), ('pickup_location_id', 'BIGINT'),
        ('dropoff_location_id', 'BIGINT'), ('rate_code_id', 'BIGINT'), ('payment_type', 'BIGINT'),
        ('fare_amount', 'DOUBLE'), ('extra', 'DOUBLE'), ('mta_tax', 'DOUBLE'), ('tip_amount', 'DOUBLE'),
        ('tolls_amount', 'DOUBLE'), ('total_amount', 'DOUBLE'), ('congestion_surcharge', 'DOUBLE'),
        ('pu_location_id', 'BIGINT'), ('do_location_id', 'BIGINT'), ('surcharge', 'DOUBLE')
    ]) AS declared
    FROM csv_fields
    WHERE is_header
), cells AS (
    SELECT
        batch_id, source_file, line_no, declared[1] AS column_name, declared[2] AS kind,
        nullif(fields[list_position(names, declared[1])], '') AS text,
        trim(text, ' ') AS bare,
        CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN bare END AS numeral,
        coalesce(
            TRY_CAST(regexp_extract(numeral, '^([+-]?\d+)(\.\d*)?$', 1) AS HUGEINT),
            TRY_CAST(trunc(TRY_CAST(numeral AS DOUBLE)) AS HUGEINT)
        ) AS whole
    FROM csv_fields JOIN headers USING (batch_id, source_file)
    WHERE NOT is_header
)
SELECT
    batch_id, source_file, line_no, column_name, text,
    CASE
        WHEN kind = 'DOUBLE' THEN numeral
        WHEN kind = 'BIGINT' THEN TRY_CAST(whole AS BIGINT)::VARCHAR
        WHEN kind = 'INTEGER' THEN TRY_CAST(whole AS INTEGER)::VARCHAR
        WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
            THEN TRY_CAST(bare[:26] AS TIMESTAMP)::VARCHAR
    END AS readable
FROM cells
