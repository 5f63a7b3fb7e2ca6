-- A blank row is added to each table and not counted, so that an empty table still lists its columns.
WITH cells AS (
    SELECT 'taxi_vendors' AS table_name, is_blank, column_name, nullif(value, '') AS value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM taxi_vendors UNION ALL BY NAME SELECT true AS is_blank)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_blank))))
    UNION ALL
    SELECT 'vendor_name_changes' AS table_name, is_blank, column_name, nullif(value, '') AS value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM vendor_name_changes UNION ALL BY NAME SELECT true AS is_blank)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_blank))))
    UNION ALL
    SELECT 'taxi_zones' AS table_name, is_blank, column_name, nullif(value, '') AS value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM taxi_zones UNION ALL BY NAME SELECT true AS is_blank)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_blank))))
    UNION ALL
    SELECT 'rate_codes' AS table_name, is_blank, column_name, nullif(value, '') AS value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM rate_codes UNION ALL BY NAME SELECT true AS is_blank)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_blank))))
    UNION ALL
    SELECT 'payment_types' AS table_name, is_blank, column_name, nullif(value, '') AS value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM payment_types UNION ALL BY NAME SELECT true AS is_blank)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_blank))))
)
SELECT
    table_name, column_name,
    count(*) - count(is_blank) AS row_count,
    row_count - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count
FROM cells
GROUP BY table_name, column_name
