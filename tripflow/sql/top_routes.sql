-- The twenty most travelled id pairs, ties by lower ids, with their share of all processed trips.
WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS trips
    FROM processed
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY trips DESC, pulocationid, dolocationid) AS INTEGER) AS rank, *
    FROM routes
)
SELECT rank, pulocationid, dolocationid, trips, trips / (SELECT count(*) FROM processed) AS share
FROM ranked
WHERE rank <= 20
