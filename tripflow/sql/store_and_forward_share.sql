-- Per vendor: rows, rows flagged as held before sending, rows with an unusable flag, and the flagged share.
SELECT vendorid, rows, flagged, unknown,
       CASE WHEN rows - unknown = 0 THEN NULL ELSE flagged / (rows - unknown) END AS share
FROM (
    SELECT CAST(VendorID AS INTEGER) AS vendorid, count(*) AS rows,
           count(*) FILTER (WHERE flag = 'Y') AS flagged,
           count(*) FILTER (WHERE flag IS NULL OR flag NOT IN ('Y', 'N')) AS unknown
    FROM (
        SELECT VendorID,
               upper(regexp_replace(store_and_fwd_flag, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS flag
        FROM trip_records
    ) f
    GROUP BY VendorID
) s
