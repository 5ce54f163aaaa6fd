WITH f AS (SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS file_name, day FROM (SELECT source_file AS path, landing_day AS day FROM dispatch_calls UNION SELECT path, landing_day FROM weather_drops)) SELECT day, list(file_name ORDER BY file_name) AS file_names FROM f GROUP BY day HAVING count(*) = 2 ORDER BY day
