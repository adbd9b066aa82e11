-- (storm, time) pairs held by two or more raw rows.
-- DuckDB SQL over views named after the input tables.
SELECT storm_id, obs_time, count(*) AS copies, min(_c0) AS first_c0,
       count(DISTINCT struct_pack(storm_id := storm_id, name := name, obs_time := obs_time, Status := Status, Latitude := Latitude, Longitude := Longitude, MaximumWind := MaximumWind, i := i, n := n, Jday := Jday, InitialMax := InitialMax, MaximumWind_p := MaximumWind_p, Latitude_p := Latitude_p, Longitude_p := Longitude_p, diff := diff, persistence := persistence, product := product, speed := speed, speed_z := speed_z, speed_m := speed_m, rapid_int := rapid_int)) = 1 AS identical
FROM storm_observations GROUP BY storm_id, obs_time HAVING count(*) >= 2
