-- Per pickup zone and month, trips against the previous month of the same zone.
WITH monthly AS (
    SELECT pulocationid, pickup_month, count(*) AS trips
    FROM processed
    WHERE pulocationid IS NOT NULL
    GROUP BY 1, 2
)
SELECT a.pulocationid, a.pickup_month, a.trips,
       CASE WHEN a.pickup_month = 1 THEN NULL ELSE coalesce(b.trips, 0) END AS prev_trips,
       CASE WHEN a.pickup_month = 1 OR coalesce(b.trips, 0) = 0 THEN NULL
            ELSE CAST(a.trips - b.trips AS DOUBLE) / b.trips END AS change
FROM monthly a
LEFT JOIN monthly b ON b.pulocationid = a.pulocationid AND b.pickup_month = a.pickup_month - 1
