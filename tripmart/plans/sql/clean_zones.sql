-- uses: plans.dim_taxi_zone
SELECT location_id, zone, borough FROM dim_taxi_zone
