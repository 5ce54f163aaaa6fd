WITH kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, obs_time ORDER BY reported_at DESC) AS rn FROM hourly_observations) WHERE rn = 1), folded AS (SELECT date_trunc('hour', obs_time) AS obs_hour, station_id, temperature_c, nullif(lower(regexp_replace(regexp_replace(sky_condition, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[\s\x{00A0}]+', ' ', 'g')), '') AS condition FROM kept), votes AS (SELECT obs_hour, condition, row_number() OVER (PARTITION BY obs_hour ORDER BY count(*) DESC, condition) AS rk FROM folded WHERE condition IS NOT NULL GROUP BY 1, 2), hourly AS (SELECT f.obs_hour, avg(f.temperature_c) AS temperature_c, v.condition AS sky_condition, count(DISTINCT f.station_id) AS stations FROM folded f LEFT JOIN votes v ON v.obs_hour = f.obs_hour AND v.rk = 1 GROUP BY f.obs_hour, v.condition) SELECT h.sky_condition, count(*) AS calls, avg(epoch_us(d.close_datetime) - epoch_us(d.received_datetime)) / 60000000.0 AS mean_minutes, max(epoch_us(d.close_datetime) - epoch_us(d.received_datetime)) / 60000000.0 AS max_minutes FROM docs d LEFT JOIN hourly h ON h.obs_hour = date_trunc('hour', d.received_datetime) WHERE d.close_datetime IS NOT NULL AND d.close_datetime >= d.received_datetime GROUP BY 1
