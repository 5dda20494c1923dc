-- Per pickup date, trips starting at, ending at and between airport zones,
-- and the revenue of trips touching one.
WITH airports AS (
    SELECT DISTINCT LocationID FROM taxi_zones WHERE service_zone = 'Airports'
), flagged AS (
    SELECT pickup_date, total_amount,
           coalesce(pulocationid IN (SELECT LocationID FROM airports), false) AS from_a,
           coalesce(dolocationid IN (SELECT LocationID FROM airports), false) AS to_a
    FROM processed
)
SELECT pickup_date,
       count(*) FILTER (WHERE from_a) AS from_airport,
       count(*) FILTER (WHERE to_a) AS to_airport,
       count(*) FILTER (WHERE from_a AND to_a) AS airport_to_airport,
       sum(total_amount) AS revenue
FROM flagged
WHERE from_a OR to_a
GROUP BY pickup_date
