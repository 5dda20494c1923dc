-- Trips per ordered pair of zone names with double quotes removed before grouping.
SELECT replace(pz.Zone, '"', '') AS pickup_zone, replace(dz.Zone, '"', '') AS dropoff_zone,
       count(*) AS trip_count
FROM processed p
LEFT JOIN taxi_zones pz ON p.pulocationid = pz.LocationID
LEFT JOIN taxi_zones dz ON p.dolocationid = dz.LocationID
GROUP BY 1, 2
