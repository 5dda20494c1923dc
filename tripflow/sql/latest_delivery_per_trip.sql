-- One processed row per trip id, from its latest batch.
SELECT *
FROM processed
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY run_date DESC) = 1
