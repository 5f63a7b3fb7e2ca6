-- uses: plans.silver_trips
WITH RECURSIVE trips AS MATERIALIZED (
    SELECT
        vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
        row_number() OVER (ORDER BY pickup_datetime, dropoff_datetime) AS id
    FROM silver_trips
), links AS MATERIALIZED (
    SELECT one.id, other.id AS linked
    FROM trips AS one JOIN trips AS other USING (vendor_id, pickup_location_id, dropoff_location_id)
    WHERE one.id <> other.id
        AND abs(epoch_us(one.pickup_datetime) - epoch_us(other.pickup_datetime)) <= 60000000
        AND abs(epoch_us(one.dropoff_datetime) - epoch_us(other.dropoff_datetime)) <= 60000000
), reach AS (
    SELECT id, linked FROM links
    UNION
    SELECT reach.id, links.linked FROM reach JOIN links ON links.id = reach.linked
), clusters AS (
    SELECT id, count(*) AS cluster_size, min(linked) AS first_id FROM reach GROUP BY id
)
SELECT
    trips.* EXCLUDE (id), cluster_size,
    earliest.pickup_datetime AS first_pickup,
    earliest.dropoff_datetime AS first_dropoff,
    trips.id = first_id AS is_first
FROM trips
JOIN clusters ON clusters.id = trips.id
JOIN trips AS earliest ON earliest.id = first_id
