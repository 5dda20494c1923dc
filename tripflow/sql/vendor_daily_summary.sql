-- Trips, passengers, revenue and zero-passenger trips per vendor and date.
SELECT vendorid, pickup_date, count(*) AS trips, sum(passenger_count) AS passengers,
       sum(total_amount) AS revenue, count(*) FILTER (WHERE passenger_count = 0) AS zero_passenger_trips
FROM processed
GROUP BY vendorid, pickup_date
