-- Trips per ISO weekday and pickup hour, averaged over the quarter's dates of that weekday.
WITH calendar AS (
    SELECT isodow(d) AS dow, count(*) AS days
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) g(d)
    GROUP BY 1
)
SELECT CAST(isodow(p.pickup_date) AS INTEGER) AS day_of_week, p.pickup_hour,
       count(*) AS trips, c.days, count(*) / c.days AS avg_trips
FROM processed p
JOIN calendar c ON isodow(p.pickup_date) = c.dow
GROUP BY 1, 2, c.days
