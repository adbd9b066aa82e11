-- Per topic partition: records, offset range, missing and repeated offsets.
-- DuckDB SQL over views named after the input tables.
SELECT "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) - count(DISTINCT "offset") AS repeated_rows
FROM payment_messages GROUP BY "partition"
