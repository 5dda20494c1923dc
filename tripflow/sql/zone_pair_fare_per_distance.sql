-- Per id pair: trips, exact median and mean amount per distance unit.
SELECT pulocationid, dolocationid, count(*) AS trips,
       median(cost_per_km) AS median_cost_per_km, avg(cost_per_km) AS mean_cost_per_km
FROM processed
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2
