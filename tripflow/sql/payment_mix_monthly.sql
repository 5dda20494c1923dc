-- Trips, revenue and trip share by payment type within each pickup month.
SELECT pickup_month, payment_type, count(*) AS trips, sum(total_amount) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS share
FROM processed
GROUP BY pickup_month, payment_type
