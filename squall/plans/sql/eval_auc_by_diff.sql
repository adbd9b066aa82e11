-- Exact AUC of diff as a score for rapid_int, ties counting one half.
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
), ranked AS (
  SELECT rapid_int, rank() OVER (ORDER BY diff) + (count(*) OVER (PARTITION BY diff) - 1) / 2.0 AS r FROM clean
), sums AS (
  SELECT count(*) FILTER (WHERE rapid_int = 1) AS p, count(*) FILTER (WHERE rapid_int <> 1) AS n,
         sum(r) FILTER (WHERE rapid_int = 1) AS rs FROM ranked
)
SELECT CAST(p AS BIGINT) AS positives, CAST(n AS BIGINT) AS negatives,
       CASE WHEN p = 0 OR n = 0 THEN NULL ELSE (rs - p * (p + 1) / 2.0) / (p * n) END AS auc
FROM sums
