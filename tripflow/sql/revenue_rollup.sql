-- Trips and revenue by trimmed borough, zone and month, with borough-month,
-- month and grand-total subtotals.
WITH joined AS (
    SELECT regexp_replace(z.Borough, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS borough,
           regexp_replace(z.Zone, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS zone,
           p.pickup_month, p.total_amount
    FROM processed p
    LEFT JOIN taxi_zones z ON p.pulocationid = z.LocationID
)
SELECT CASE grouping(borough, zone, pickup_month)
           WHEN 0 THEN 'zone' WHEN 2 THEN 'borough' WHEN 6 THEN 'month' ELSE 'total' END AS level,
       borough, zone, pickup_month, count(*) AS trips, sum(total_amount) AS revenue
FROM joined
GROUP BY GROUPING SETS ((borough, zone, pickup_month), (borough, pickup_month), (pickup_month), ())
