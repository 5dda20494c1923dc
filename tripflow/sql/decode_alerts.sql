-- Every notification decoded into alarm name, reason and parse status.
SELECT * FROM decoded
