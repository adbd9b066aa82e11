-- First record and number of copies of every distinct (key, value) message with a value.
-- DuckDB SQL over views named after the input tables.
WITH numbered AS (
  SELECT "partition", "offset", "timestamp",
         row_number() OVER (PARTITION BY key, value ORDER BY "partition", "offset") AS r,
         count(*) OVER (PARTITION BY key, value) AS copies
  FROM payment_messages WHERE value IS NOT NULL
)
SELECT "partition", "offset", "timestamp", copies FROM numbered WHERE r = 1
