-- Raw trip rows that pass every cleaning rule: the passing rows picked up
-- within the first quarter of 2024, both ends included.
SELECT *
FROM passing
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
