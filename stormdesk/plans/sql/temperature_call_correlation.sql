WITH kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, obs_time ORDER BY reported_at DESC) AS rn FROM hourly_observations) WHERE rn = 1), folded AS (SELECT date_trunc('hour', obs_time) AS obs_hour, station_id, temperature_c, nullif(lower(regexp_replace(regexp_replace(sky_condition, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[\s\x{00A0}]+', ' ', 'g')), '') AS condition FROM kept), votes AS (SELECT obs_hour, condition, row_number() OVER (PARTITION BY obs_hour ORDER BY count(*) DESC, condition) AS rk FROM folded WHERE condition IS NOT NULL GROUP BY 1, 2), hourly AS (SELECT f.obs_hour, avg(f.temperature_c) AS temperature_c, v.condition AS sky_condition, count(DISTINCT f.station_id) AS stations FROM folded f LEFT JOIN votes v ON v.obs_hour = f.obs_hour AND v.rk = 1 GROUP BY f.obs_hour, v.condition), t AS (SELECT CAST(obs_hour AS DATE) AS d, avg(temperature_c) AS t FROM hourly GROUP BY 1 HAVING avg(temperature_c) IS NOT NULL), c AS (SELECT CAST(received_datetime AS DATE) AS d, count(*) AS c FROM docs GROUP BY 1) SELECT count(*) AS days, CASE WHEN count(*) >= 2 AND stddev_samp(t) > 0 AND stddev_samp(c) > 0 THEN covar_samp(t, c) / (stddev_samp(t) * stddev_samp(c)) END AS correlation FROM t JOIN c USING (d)
