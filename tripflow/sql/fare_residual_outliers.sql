-- Processed trips whose amount is more than four training RMSEs from the fitted fare model.
WITH m AS (
    SELECT avg(trip_distance) AS m1, avg(trip_duration) AS m2, avg(total_amount) AS my,
           var_pop(trip_distance) AS s11, var_pop(trip_duration) AS s22,
           covar_pop(trip_distance, trip_duration) AS s12,
           covar_pop(trip_distance, total_amount) AS s1y, covar_pop(trip_duration, total_amount) AS s2y
    FROM processed
), b AS (
    SELECT *, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
              (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2
    FROM m
), scored AS (
    SELECT p.trip_id, p.run_date, p.total_amount,
           (SELECT my - b1 * m1 - b2 * m2 FROM b) + (SELECT b1 FROM b) * p.trip_distance
           + (SELECT b2 FROM b) * p.trip_duration AS predicted
    FROM processed p
)
SELECT trip_id, run_date, total_amount, predicted, total_amount - predicted AS residual
FROM scored
WHERE abs(total_amount - predicted) > 4 * (SELECT sqrt(avg(power(total_amount - predicted, 2))) FROM scored)
