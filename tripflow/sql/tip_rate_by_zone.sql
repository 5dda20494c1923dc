-- Card-paid kept trips with a positive fare, per pickup zone: trips, tipped
-- trips, and tips over fares.
SELECT CAST(PULocationID AS INTEGER) AS pulocationid,
       count(*) AS card_trips,
       count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM kept
WHERE payment_type = 1 AND fare_amount > 0
GROUP BY PULocationID
