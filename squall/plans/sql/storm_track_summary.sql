-- Per storm: distinct times, span, peak wind, declared length.
-- DuckDB SQL over views named after the input tables.
SELECT storm_id, count(DISTINCT obs_time) AS observations, min(obs_time) AS first_time,
       max(obs_time) AS last_time, max(MaximumWind) AS peak_wind, max(n) AS declared_length
FROM storm_observations GROUP BY storm_id
