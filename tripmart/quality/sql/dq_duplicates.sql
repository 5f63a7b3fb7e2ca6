-- uses: plans.keyed_trips
SELECT date_key, vendor_sk, pickup_zone_sk, count(*) AS trip_count
FROM keyed_trips
GROUP BY ALL
HAVING trip_count >= 2
