-- uses: quality.lookup_members, jobs.valid_trips
WITH delivered AS (
    WITH taxi_vendors AS (FROM taxi_vendors_next), vendor_name_changes AS (FROM vendor_name_changes_next),
        taxi_zones AS (FROM taxi_zones_next), rate_codes AS (FROM rate_codes_next),
        payment_types AS (FROM payment_types_next)
    -- insert: quality.lookup_members
), differences AS (
    SELECT
        coalesce(old.table_name, new.table_name) AS table_name,
        coalesce(old.id_value, new.id_value) AS id_value,
        coalesce(old.change_date, new.change_date) AS change_date,
        CASE WHEN old.names IS NULL THEN 'ADDED' WHEN new.names IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_type,
        if(change_type = 'CHANGED', array_to_string(
            [old.names[i] FOR i IN [1, 2, 3] IF old.cells[i] IS DISTINCT FROM new.cells[i]], ','
        ), '') AS changed_columns
    FROM lookup_members AS old FULL JOIN delivered AS new
        ON old.table_name = new.table_name
        AND old.id_value IS NOT DISTINCT FROM new.id_value
        AND old.change_date IS NOT DISTINCT FROM new.change_date
    WHERE old.cells IS DISTINCT FROM new.cells
)
SELECT *, (
    SELECT count(*) FROM valid_trips
    WHERE CASE table_name
        WHEN 'taxi_vendors' THEN vendor_id = id_value
        WHEN 'vendor_name_changes' THEN vendor_id = id_value AND trip_date >= change_date
        WHEN 'taxi_zones' THEN id_value IN (pickup_location_id, dropoff_location_id)
        WHEN 'rate_codes' THEN rate_code_id = id_value
        ELSE payment_type = id_value
    END
) AS trip_count
FROM differences
