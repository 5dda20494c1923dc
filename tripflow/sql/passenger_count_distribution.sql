-- Trips per vendor and passenger count, with the share of the vendor's trips.
SELECT vendorid, passenger_count, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY vendorid) AS share
FROM processed
GROUP BY 1, 2
