-- Count, mean, sample stddev, min and max per feature over cleaned rows.
-- DuckDB SQL over views named after the input tables.
WITH clean AS (
SELECT * FROM (SELECT _c0,
       storm_id,
       name,
       obs_time,
       Status,
       Latitude,
       Longitude,
       MaximumWind,
       i,
       n,
       Jday,
       TRY_CAST(trunc((CASE WHEN isinf((CASE WHEN regexp_full_match(trim(CAST(InitialMax AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(InitialMax AS VARCHAR), ' ') AS DOUBLE) END)) OR isnan((CASE WHEN regexp_full_match(trim(CAST(InitialMax AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(InitialMax AS VARCHAR), ' ') AS DOUBLE) END)) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(CAST(InitialMax AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(InitialMax AS VARCHAR), ' ') AS DOUBLE) END) END)) AS INTEGER) AS InitialMax,
       TRY_CAST(trunc((CASE WHEN isinf((CASE WHEN regexp_full_match(trim(CAST(MaximumWind_p AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(MaximumWind_p AS VARCHAR), ' ') AS DOUBLE) END)) OR isnan((CASE WHEN regexp_full_match(trim(CAST(MaximumWind_p AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(MaximumWind_p AS VARCHAR), ' ') AS DOUBLE) END)) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(CAST(MaximumWind_p AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(MaximumWind_p AS VARCHAR), ' ') AS DOUBLE) END) END)) AS INTEGER) AS MaximumWind_p,
       TRY_CAST(trunc((CASE WHEN isinf((CASE WHEN regexp_full_match(trim(CAST(Latitude_p AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Latitude_p AS VARCHAR), ' ') AS DOUBLE) END)) OR isnan((CASE WHEN regexp_full_match(trim(CAST(Latitude_p AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Latitude_p AS VARCHAR), ' ') AS DOUBLE) END)) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(CAST(Latitude_p AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Latitude_p AS VARCHAR), ' ') AS DOUBLE) END) END)) AS INTEGER) AS Latitude_p,
       TRY_CAST(trunc((CASE WHEN isinf((CASE WHEN regexp_full_match(trim(CAST(Longitude_p AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Longitude_p AS VARCHAR), ' ') AS DOUBLE) END)) OR isnan((CASE WHEN regexp_full_match(trim(CAST(Longitude_p AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Longitude_p AS VARCHAR), ' ') AS DOUBLE) END)) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(CAST(Longitude_p AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(Longitude_p AS VARCHAR), ' ') AS DOUBLE) END) END)) AS INTEGER) AS Longitude_p,
       TRY_CAST(trunc((CASE WHEN isinf((CASE WHEN regexp_full_match(trim(CAST(diff AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(diff AS VARCHAR), ' ') AS DOUBLE) END)) OR isnan((CASE WHEN regexp_full_match(trim(CAST(diff AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(diff AS VARCHAR), ' ') AS DOUBLE) END)) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(CAST(diff AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(diff AS VARCHAR), ' ') AS DOUBLE) END) END)) AS INTEGER) AS diff,
       TRY_CAST(trunc((CASE WHEN isinf((CASE WHEN regexp_full_match(trim(CAST(persistence AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(persistence AS VARCHAR), ' ') AS DOUBLE) END)) OR isnan((CASE WHEN regexp_full_match(trim(CAST(persistence AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(persistence AS VARCHAR), ' ') AS DOUBLE) END)) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(CAST(persistence AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(persistence AS VARCHAR), ' ') AS DOUBLE) END) END)) AS INTEGER) AS persistence,
       TRY_CAST(trunc((CASE WHEN isinf((CASE WHEN regexp_full_match(trim(CAST(product AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(product AS VARCHAR), ' ') AS DOUBLE) END)) OR isnan((CASE WHEN regexp_full_match(trim(CAST(product AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(product AS VARCHAR), ' ') AS DOUBLE) END)) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(CAST(product AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(product AS VARCHAR), ' ') AS DOUBLE) END) END)) AS INTEGER) AS product,
       (CASE WHEN isinf((CASE WHEN regexp_full_match(trim(CAST(speed AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(speed AS VARCHAR), ' ') AS DOUBLE) END)) OR isnan((CASE WHEN regexp_full_match(trim(CAST(speed AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(speed AS VARCHAR), ' ') AS DOUBLE) END)) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(CAST(speed AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(speed AS VARCHAR), ' ') AS DOUBLE) END) END) AS speed,
       (CASE WHEN isinf((CASE WHEN regexp_full_match(trim(CAST(speed_z AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(speed_z AS VARCHAR), ' ') AS DOUBLE) END)) OR isnan((CASE WHEN regexp_full_match(trim(CAST(speed_z AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(speed_z AS VARCHAR), ' ') AS DOUBLE) END)) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(CAST(speed_z AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(speed_z AS VARCHAR), ' ') AS DOUBLE) END) END) AS speed_z,
       (CASE WHEN isinf((CASE WHEN regexp_full_match(trim(CAST(speed_m AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(speed_m AS VARCHAR), ' ') AS DOUBLE) END)) OR isnan((CASE WHEN regexp_full_match(trim(CAST(speed_m AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(speed_m AS VARCHAR), ' ') AS DOUBLE) END)) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(CAST(speed_m AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(speed_m AS VARCHAR), ' ') AS DOUBLE) END) END) AS speed_m,
       TRY_CAST(trunc((CASE WHEN isinf((CASE WHEN regexp_full_match(trim(CAST(rapid_int AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(rapid_int AS VARCHAR), ' ') AS DOUBLE) END)) OR isnan((CASE WHEN regexp_full_match(trim(CAST(rapid_int AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(rapid_int AS VARCHAR), ' ') AS DOUBLE) END)) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(CAST(rapid_int AS VARCHAR), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(rapid_int AS VARCHAR), ' ') AS DOUBLE) END) END)) AS INTEGER) AS rapid_int
FROM storm_observations) WHERE CASE WHEN _c0 IS NULL THEN 1 ELSE 0 END + CASE WHEN storm_id IS NULL THEN 1 ELSE 0 END + CASE WHEN name IS NULL THEN 1 ELSE 0 END + CASE WHEN obs_time IS NULL THEN 1 ELSE 0 END + CASE WHEN Status IS NULL THEN 1 ELSE 0 END + CASE WHEN Latitude IS NULL THEN 1 ELSE 0 END + CASE WHEN Longitude IS NULL THEN 1 ELSE 0 END + CASE WHEN MaximumWind IS NULL THEN 1 ELSE 0 END + CASE WHEN i IS NULL THEN 1 ELSE 0 END + CASE WHEN n IS NULL THEN 1 ELSE 0 END + CASE WHEN Jday IS NULL THEN 1 ELSE 0 END + CASE WHEN InitialMax IS NULL THEN 1 ELSE 0 END + CASE WHEN MaximumWind_p IS NULL THEN 1 ELSE 0 END + CASE WHEN Latitude_p IS NULL THEN 1 ELSE 0 END + CASE WHEN Longitude_p IS NULL THEN 1 ELSE 0 END + CASE WHEN diff IS NULL THEN 1 ELSE 0 END + CASE WHEN persistence IS NULL THEN 1 ELSE 0 END + CASE WHEN product IS NULL THEN 1 ELSE 0 END + CASE WHEN speed IS NULL THEN 1 ELSE 0 END + CASE WHEN speed_z IS NULL THEN 1 ELSE 0 END + CASE WHEN speed_m IS NULL THEN 1 ELSE 0 END + CASE WHEN rapid_int IS NULL THEN 1 ELSE 0 END = 0
)
SELECT 'Latitude' AS feature, count(Latitude) AS count, avg(CAST(Latitude AS DOUBLE)) AS mean, stddev_samp(CAST(Latitude AS DOUBLE)) AS stddev, CAST(min(Latitude) AS DOUBLE) AS min, CAST(max(Latitude) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'Longitude' AS feature, count(Longitude) AS count, avg(CAST(Longitude AS DOUBLE)) AS mean, stddev_samp(CAST(Longitude AS DOUBLE)) AS stddev, CAST(min(Longitude) AS DOUBLE) AS min, CAST(max(Longitude) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'MaximumWind' AS feature, count(MaximumWind) AS count, avg(CAST(MaximumWind AS DOUBLE)) AS mean, stddev_samp(CAST(MaximumWind AS DOUBLE)) AS stddev, CAST(min(MaximumWind) AS DOUBLE) AS min, CAST(max(MaximumWind) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'i' AS feature, count(i) AS count, avg(CAST(i AS DOUBLE)) AS mean, stddev_samp(CAST(i AS DOUBLE)) AS stddev, CAST(min(i) AS DOUBLE) AS min, CAST(max(i) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'n' AS feature, count(n) AS count, avg(CAST(n AS DOUBLE)) AS mean, stddev_samp(CAST(n AS DOUBLE)) AS stddev, CAST(min(n) AS DOUBLE) AS min, CAST(max(n) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'Jday' AS feature, count(Jday) AS count, avg(CAST(Jday AS DOUBLE)) AS mean, stddev_samp(CAST(Jday AS DOUBLE)) AS stddev, CAST(min(Jday) AS DOUBLE) AS min, CAST(max(Jday) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'InitialMax' AS feature, count(InitialMax) AS count, avg(CAST(InitialMax AS DOUBLE)) AS mean, stddev_samp(CAST(InitialMax AS DOUBLE)) AS stddev, CAST(min(InitialMax) AS DOUBLE) AS min, CAST(max(InitialMax) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'MaximumWind_p' AS feature, count(MaximumWind_p) AS count, avg(CAST(MaximumWind_p AS DOUBLE)) AS mean, stddev_samp(CAST(MaximumWind_p AS DOUBLE)) AS stddev, CAST(min(MaximumWind_p) AS DOUBLE) AS min, CAST(max(MaximumWind_p) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'Latitude_p' AS feature, count(Latitude_p) AS count, avg(CAST(Latitude_p AS DOUBLE)) AS mean, stddev_samp(CAST(Latitude_p AS DOUBLE)) AS stddev, CAST(min(Latitude_p) AS DOUBLE) AS min, CAST(max(Latitude_p) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'Longitude_p' AS feature, count(Longitude_p) AS count, avg(CAST(Longitude_p AS DOUBLE)) AS mean, stddev_samp(CAST(Longitude_p AS DOUBLE)) AS stddev, CAST(min(Longitude_p) AS DOUBLE) AS min, CAST(max(Longitude_p) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'diff' AS feature, count(diff) AS count, avg(CAST(diff AS DOUBLE)) AS mean, stddev_samp(CAST(diff AS DOUBLE)) AS stddev, CAST(min(diff) AS DOUBLE) AS min, CAST(max(diff) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'persistence' AS feature, count(persistence) AS count, avg(CAST(persistence AS DOUBLE)) AS mean, stddev_samp(CAST(persistence AS DOUBLE)) AS stddev, CAST(min(persistence) AS DOUBLE) AS min, CAST(max(persistence) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'product' AS feature, count(product) AS count, avg(CAST(product AS DOUBLE)) AS mean, stddev_samp(CAST(product AS DOUBLE)) AS stddev, CAST(min(product) AS DOUBLE) AS min, CAST(max(product) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'speed' AS feature, count(speed) AS count, avg(CAST(speed AS DOUBLE)) AS mean, stddev_samp(CAST(speed AS DOUBLE)) AS stddev, CAST(min(speed) AS DOUBLE) AS min, CAST(max(speed) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'speed_z' AS feature, count(speed_z) AS count, avg(CAST(speed_z AS DOUBLE)) AS mean, stddev_samp(CAST(speed_z AS DOUBLE)) AS stddev, CAST(min(speed_z) AS DOUBLE) AS min, CAST(max(speed_z) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'speed_m' AS feature, count(speed_m) AS count, avg(CAST(speed_m AS DOUBLE)) AS mean, stddev_samp(CAST(speed_m AS DOUBLE)) AS stddev, CAST(min(speed_m) AS DOUBLE) AS min, CAST(max(speed_m) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'rapid_int' AS feature, count(rapid_int) AS count, avg(CAST(rapid_int AS DOUBLE)) AS mean, stddev_samp(CAST(rapid_int AS DOUBLE)) AS stddev, CAST(min(rapid_int) AS DOUBLE) AS min, CAST(max(rapid_int) AS DOUBLE) AS max FROM clean
