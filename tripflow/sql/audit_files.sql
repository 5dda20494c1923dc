-- Each listed file with its size, delivered rows and usability.
SELECT * FROM audit
