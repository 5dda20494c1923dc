-- Per pickup zone and date with trips, the zone's trips over the seven calendar days ending that date.
WITH daily AS (
    SELECT pulocationid, pickup_date, count(*) AS trips
    FROM processed
    WHERE pulocationid IS NOT NULL
    GROUP BY 1, 2
)
SELECT pulocationid, pickup_date, trips,
       sum(trips) OVER (PARTITION BY pulocationid ORDER BY pickup_date
                        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS trips_7d
FROM daily
