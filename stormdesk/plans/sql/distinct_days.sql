SELECT DISTINCT day FROM (SELECT landing_day AS day FROM dispatch_calls UNION SELECT landing_day FROM weather_drops) ORDER BY day
