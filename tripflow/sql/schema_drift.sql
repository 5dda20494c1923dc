-- Each readable listed file's columns against the raw contract.
SELECT * FROM drift
