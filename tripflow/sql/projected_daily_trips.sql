-- Trips per pickup date so far, and expected once late batches are in.
WITH arrivals AS (
    SELECT pickup_date, greatest(min(run_date) - pickup_date, 0) AS wait,
           (SELECT max(run_date) FROM trip_records) - pickup_date AS age
    FROM processed GROUP BY trip_id, pickup_date
),
steps AS (SELECT unnest(range(1, (SELECT max(wait) FROM arrivals) + 1)) AS k),
growth AS (
    SELECT k, coalesce(count(*) FILTER (wait <= k) / nullif(count(*) FILTER (wait < k), 0), 1) AS factor
    FROM steps JOIN arrivals ON age >= k GROUP BY k
),
dates AS (SELECT pickup_date, age, count(*) AS arrived FROM arrivals GROUP BY pickup_date, age)
SELECT pickup_date, arrived, arrived * coalesce(product(factor), 1) AS expected
FROM dates LEFT JOIN growth ON k > age
GROUP BY pickup_date, arrived
