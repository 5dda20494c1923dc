-- Trips per ordered pair of raw zone names; quotes removed only after grouping.
SELECT replace(pickup_zone, '"', '') AS pickup_zone,
       replace(dropoff_zone, '"', '') AS dropoff_zone,
       trip_count
FROM (
    SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, count(*) AS trip_count
    FROM processed p
    LEFT JOIN taxi_zones pz ON p.pulocationid = pz.LocationID
    LEFT JOIN taxi_zones dz ON p.dolocationid = dz.LocationID
    GROUP BY pz.Zone, dz.Zone
) g
