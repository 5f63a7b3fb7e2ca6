-- uses: plans.published_trips
-- All columns but trip_fact_sk. The new lookups arrive as CSV, in which empty text is null.
WITH refreshed AS (
    WITH taxi_vendors AS (SELECT vendor_id, nullif(COLUMNS(* EXCLUDE vendor_id), '') FROM taxi_vendors_next),
        vendor_name_changes AS (
            SELECT vendor_id, change_date, nullif(COLUMNS(* EXCLUDE (vendor_id, change_date)), '')
            FROM vendor_name_changes_next
        ),
        taxi_zones AS (SELECT location_id, nullif(COLUMNS(* EXCLUDE location_id), '') FROM taxi_zones_next),
        rate_codes AS (SELECT rate_code_id, nullif(COLUMNS(* EXCLUDE rate_code_id), '') FROM rate_codes_next),
        payment_types AS (
            SELECT payment_type_id, nullif(COLUMNS(* EXCLUDE payment_type_id), '') FROM payment_types_next
        )
    -- insert: plans.published_trips
)
SELECT
    new.date_key, new.vendor_sk, new.pickup_zone_sk, new.dropoff_zone_sk, new.rate_code_sk, new.payment_type_sk,
    new.time_block_sk, new.trip_date, new.passenger_count, new.trip_distance, new.fare_amount, new.extra,
    new.tip_amount, new.tolls_amount, new.total_amount,
    new.vendor_name, new.pickup_zone, new.rate_code_name, new.payment_type_name,
    (old.vendor_sk IS DISTINCT FROM new.vendor_sk)::INTEGER
        + (old.pickup_zone_sk IS DISTINCT FROM new.pickup_zone_sk)::INTEGER
        + (old.dropoff_zone_sk IS DISTINCT FROM new.dropoff_zone_sk)::INTEGER
        + (old.rate_code_sk IS DISTINCT FROM new.rate_code_sk)::INTEGER
        + (old.payment_type_sk IS DISTINCT FROM new.payment_type_sk)::INTEGER AS changed_keys
FROM refreshed AS new JOIN published_trips AS old
    ON old.vendor_id IS NOT DISTINCT FROM new.vendor_id
    AND old.pickup_datetime IS NOT DISTINCT FROM new.pickup_datetime
    AND old.dropoff_datetime IS NOT DISTINCT FROM new.dropoff_datetime
    AND old.pickup_location_id IS NOT DISTINCT FROM new.pickup_location_id
    AND old.dropoff_location_id IS NOT DISTINCT FROM new.dropoff_location_id
