-- Ordinary least squares of total amount on distance and duration over processed
-- trips, solved from population covariances, with the training RMSE.
WITH m AS (
    SELECT avg(trip_distance) AS m1, avg(trip_duration) AS m2, avg(total_amount) AS my,
           var_pop(trip_distance) AS s11, var_pop(trip_duration) AS s22,
           covar_pop(trip_distance, trip_duration) AS s12,
           covar_pop(trip_distance, total_amount) AS s1y, covar_pop(trip_duration, total_amount) AS s2y,
           count(*) AS n
    FROM processed
), b AS (
    SELECT *, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b_distance,
              (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b_duration
    FROM m
), model AS (
    SELECT my - b_distance * m1 - b_duration * m2 AS intercept, b_distance, b_duration, n FROM b
)
SELECT intercept, b_distance, b_duration, n,
       (SELECT sqrt(avg(power(p.total_amount - (intercept + b_distance * p.trip_distance
                                                 + b_duration * p.trip_duration), 2)))
        FROM processed p) AS rmse
FROM model
