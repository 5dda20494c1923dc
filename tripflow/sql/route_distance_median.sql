-- Exact median distance and duration per id pair (mean of the middle two for even counts).
SELECT pulocationid, dolocationid, count(*) AS trips,
       median(trip_distance) AS median_distance, median(trip_duration) AS median_duration
FROM processed
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2
