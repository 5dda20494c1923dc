-- Share of each trip category within its pickup month.
SELECT pickup_month, trip_category, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS share
FROM processed
GROUP BY pickup_month, trip_category
