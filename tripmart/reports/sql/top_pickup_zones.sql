-- uses: plans.published_trips
SELECT pickup_zone AS zone, count(*) AS trip_count
FROM published_trips
WHERE pickup_zone_sk IS NOT NULL
GROUP BY ALL
ORDER BY trip_count DESC, zone
LIMIT 10
