-- The five most frequent dropoff zones of each pickup zone, ties by lower dropoff id.
SELECT pulocationid, rank, dolocationid, trips
FROM (
    SELECT pulocationid, dolocationid, count(*) AS trips,
           CAST(row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, dolocationid) AS INTEGER)
               AS rank
    FROM processed
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY pulocationid, dolocationid
) t
WHERE rank <= 5
