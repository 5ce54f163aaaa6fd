SELECT DISTINCT path, file_name, day FROM (SELECT source_file AS path, regexp_extract(source_file, '[^/]*$') AS file_name, landing_day AS day FROM dispatch_calls UNION SELECT path, regexp_extract(path, '[^/]*$'), landing_day FROM weather_drops) WHERE contains(file_name, '.csv')
