-- Trips per side and id whose id is NULL or absent from the zone lookup.
WITH ids AS (SELECT DISTINCT LocationID FROM taxi_zones)
SELECT 'pickup' AS side, pulocationid AS location_id, count(*) AS trips
FROM processed
WHERE pulocationid IS NULL OR pulocationid NOT IN (SELECT LocationID FROM ids)
GROUP BY pulocationid
UNION ALL
SELECT 'dropoff' AS side, dolocationid AS location_id, count(*) AS trips
FROM processed
WHERE dolocationid IS NULL OR dolocationid NOT IN (SELECT LocationID FROM ids)
GROUP BY dolocationid
