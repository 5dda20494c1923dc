-- Processed trips with the lookup's columns for both ends.
SELECT p.*, a.Borough AS pickup_borough, replace(a.Zone, '"', '') AS pickup_zone, a.service_zone AS pickup_service_zone,
       b.Borough AS dropoff_borough, replace(b.Zone, '"', '') AS dropoff_zone, b.service_zone AS dropoff_service_zone
FROM processed p
LEFT JOIN taxi_zones a ON a.LocationID = pulocationid
LEFT JOIN taxi_zones b ON b.LocationID = dolocationid
