-- Trips per ordered pair of trimmed borough names, through both lookup joins.
SELECT regexp_replace(pz.Borough, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS pickup_borough,
       regexp_replace(dz.Borough, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS dropoff_borough,
       count(*) AS trip_count
FROM processed p
LEFT JOIN taxi_zones pz ON p.pulocationid = pz.LocationID
LEFT JOIN taxi_zones dz ON p.dolocationid = dz.LocationID
GROUP BY 1, 2
