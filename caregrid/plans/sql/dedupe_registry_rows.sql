-- One row per distinct raw registry row, with the number of copies.
SELECT *, count(*) AS copies
FROM registry_rows
GROUP BY ALL
