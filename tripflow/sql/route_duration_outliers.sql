-- Processed trips more than five median absolute deviations from their route's median duration,
-- on routes with at least 20 trips.
WITH p AS (
    SELECT * FROM processed WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
), centre AS (
    SELECT pulocationid, dolocationid, count(*) AS n, median(trip_duration) AS med FROM p GROUP BY 1, 2
), spread AS (
    SELECT p.pulocationid, p.dolocationid, median(abs(p.trip_duration - c.med)) AS mad
    FROM p JOIN centre c ON p.pulocationid = c.pulocationid AND p.dolocationid = c.dolocationid
    GROUP BY 1, 2
)
SELECT p.trip_id, p.run_date, p.pulocationid, p.dolocationid, p.trip_duration,
       (p.trip_duration - c.med) / s.mad AS score
FROM p
JOIN centre c ON p.pulocationid = c.pulocationid AND p.dolocationid = c.dolocationid
JOIN spread s ON p.pulocationid = s.pulocationid AND p.dolocationid = s.dolocationid
WHERE c.n >= 20 AND s.mad > 0 AND abs(p.trip_duration - c.med) > 5 * s.mad
