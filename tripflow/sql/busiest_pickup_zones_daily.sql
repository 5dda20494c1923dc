-- The ten busiest pickup zones of each date, with the zone name.
WITH ranked AS (
    SELECT pickup_date, pulocationid, count(*) AS trips,
           CAST(row_number() OVER (PARTITION BY pickup_date ORDER BY count(*) DESC, pulocationid) AS INTEGER)
               AS rank
    FROM processed
    WHERE pulocationid IS NOT NULL
    GROUP BY pickup_date, pulocationid
), names AS (
    SELECT LocationID, min(Zone) AS zone FROM taxi_zones GROUP BY LocationID
)
SELECT r.pickup_date, r.rank, r.pulocationid, n.zone, r.trips
FROM ranked r LEFT JOIN names n ON r.pulocationid = n.LocationID
WHERE r.rank <= 10
