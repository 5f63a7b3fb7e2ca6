WITH survivors AS (
    SELECT *
    FROM (SELECT location_id, trim(borough, ' ') AS borough, trim(zone_name, ' ') AS zone FROM taxi_zones)
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY zone, borough) = 1
)
SELECT (row_number() OVER (ORDER BY location_id NULLS FIRST))::INTEGER AS zone_sk, * FROM survivors
