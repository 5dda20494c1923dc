-- Per batch and coded column, how far the mix of values moved from the seven days before.
WITH coded AS (
    UNPIVOT (SELECT run_date, CAST(coalesce(VendorID, -1) AS BIGINT) AS VendorID, coalesce(passenger_count, -1) AS passenger_count,
                    CAST(coalesce(PULocationID, -1) AS BIGINT) AS PULocationID,
                    CAST(coalesce(DOLocationID, -1) AS BIGINT) AS DOLocationID,
                    coalesce(payment_type, -1) AS payment_type FROM trip_records)
    ON VendorID, passenger_count, PULocationID, DOLocationID, payment_type INTO NAME "column" VALUE code
), counted AS (SELECT run_date, "column", code, count(*) AS n FROM coded GROUP BY ALL
), dates AS (SELECT run_date, "column", sum(n) AS total FROM counted GROUP BY ALL
), earlier AS (
    SELECT d.run_date, d."column", c.code, sum(n) AS n
    FROM dates d JOIN counted c ON c."column" = d."column" AND c.run_date BETWEEN d.run_date - 7 AND d.run_date - 1 GROUP BY ALL
), earlier_total AS (SELECT run_date, "column", sum(n) AS total FROM earlier GROUP BY ALL
), moved AS (
    SELECT run_date, "column", sum(abs(coalesce(c.n, 0) / d.total - coalesce(e.n, 0) / t.total)) / 2 AS drift
    FROM counted c FULL JOIN earlier e USING (run_date, "column", code)
    JOIN dates d USING (run_date, "column") JOIN earlier_total t USING (run_date, "column") GROUP BY ALL
)
SELECT run_date, "column", CAST(d.total AS BIGINT) AS "rows", CAST(coalesce(t.total, 0) AS BIGINT) AS previous_rows, drift
FROM dates d LEFT JOIN earlier_total t USING (run_date, "column") LEFT JOIN moved USING (run_date, "column")
