-- Records more than ten minutes behind the high water of earlier offsets.
-- DuckDB SQL over views named after the input tables.
WITH once AS (
  SELECT DISTINCT "partition", "offset", "timestamp" FROM payment_messages
), hw AS (
  SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM once
)
SELECT "partition", "offset", "timestamp", high_water,
       CAST(floor((epoch_us(high_water) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lateness_seconds
FROM hw WHERE epoch_us(high_water) - epoch_us("timestamp") > 600000000
