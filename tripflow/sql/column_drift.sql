-- Each readable listed file's columns against the raw contract, matched by
-- lower-case name: ok, type_changed, missing (contract only) or extra (file only).
-- The contract: VendorID int, tpep_pickup_datetime timestamp_ntz,
-- tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double,
-- PULocationID int, DOLocationID int, payment_type bigint, total_amount double.
WITH files AS (
    SELECT DISTINCT ON (file_path) file_path, columns FROM file_manifest WHERE columns IS NOT NULL
), found AS (
    SELECT file_path, c.name AS name, c.type AS type
    FROM (SELECT file_path, unnest(columns) AS c FROM files) u
), wanted AS (
    SELECT file_path, c.name AS name, c.type AS type
    FROM (SELECT file_path,
                 unnest([{'name': 'VendorID', 'type': 'int'},
                         {'name': 'tpep_pickup_datetime', 'type': 'timestamp_ntz'},
                         {'name': 'tpep_dropoff_datetime', 'type': 'timestamp_ntz'},
                         {'name': 'passenger_count', 'type': 'bigint'},
                         {'name': 'trip_distance', 'type': 'double'},
                         {'name': 'PULocationID', 'type': 'int'},
                         {'name': 'DOLocationID', 'type': 'int'},
                         {'name': 'payment_type', 'type': 'bigint'},
                         {'name': 'total_amount', 'type': 'double'}]) AS c
          FROM files) u
)
SELECT coalesce(w.file_path, f.file_path) AS file_path,
       coalesce(w.name, f.name) AS "column",
       w.type AS expected_type, f.type AS actual_type,
       CASE WHEN f.name IS NULL THEN 'missing'
            WHEN w.name IS NULL THEN 'extra'
            WHEN lower(w.type) = lower(f.type) THEN 'ok'
            ELSE 'type_changed' END AS status
FROM wanted w
FULL JOIN found f ON w.file_path = f.file_path AND lower(w.name) = lower(f.name)
