-- Lookup rows that change matrix results: repeated ids, shared names, quoted, padded or missing names.
WITH named AS (
    SELECT LocationID,
           regexp_replace(replace(Zone, '"', ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS name
    FROM taxi_zones
    WHERE Zone IS NOT NULL
)
SELECT DISTINCT CAST(LocationID AS INTEGER) AS LocationID, issue
FROM (
    SELECT LocationID, 'repeated_id' AS issue FROM taxi_zones GROUP BY LocationID HAVING count(*) > 1
    UNION ALL
    SELECT a.LocationID, 'shared_name' FROM named a JOIN named b ON a.name = b.name AND a.LocationID <> b.LocationID
    UNION ALL
    SELECT LocationID, 'quoted' FROM taxi_zones WHERE contains(Zone, '"')
    UNION ALL
    SELECT LocationID, 'padded' FROM taxi_zones
    WHERE regexp_matches(Borough, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')
       OR regexp_matches(Zone, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')
    UNION ALL
    SELECT LocationID, 'missing_name' FROM taxi_zones WHERE Zone IS NULL
) issues
