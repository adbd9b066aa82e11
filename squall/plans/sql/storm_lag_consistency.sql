-- Rows whose previous-wind or wind-change column disagrees with the track.
-- DuckDB SQL over views named after the input tables.
WITH typed AS (
SELECT _c0,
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
FROM storm_observations
), per_time AS (
  SELECT storm_id, obs_time, max(MaximumWind) AS w FROM typed
  WHERE storm_id IS NOT NULL AND obs_time IS NOT NULL GROUP BY storm_id, obs_time
), prev AS (
  SELECT storm_id, obs_time, lag(w) OVER (PARTITION BY storm_id ORDER BY obs_time) AS prev_wind FROM per_time
), checked AS (
  SELECT t._c0, t.storm_id, t.obs_time, p.prev_wind,
         (t.MaximumWind_p IS NOT DISTINCT FROM p.prev_wind) AS wind_p_ok,
         coalesce(t.diff = t.MaximumWind - t.MaximumWind_p, true) AS diff_ok
  FROM typed t LEFT JOIN prev p ON t.storm_id = p.storm_id AND t.obs_time = p.obs_time
)
SELECT * FROM checked WHERE NOT wind_p_ok OR NOT diff_ok
