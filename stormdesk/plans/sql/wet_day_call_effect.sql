SELECT CASE WHEN precip_max > 0 THEN 'wet' ELSE 'dry' END AS day_class, count(*) AS days, sum(calls)::BIGINT AS total_calls, sum(calls) / count(*) AS mean_calls FROM (SELECT d.day, coalesce(c.calls, 0) AS calls, list_max([x.value FOR x IN d.weather]) AS precip_max FROM daily d LEFT JOIN (SELECT day, count(*) AS calls FROM docs GROUP BY 1) c USING (day)) WHERE precip_max IS NOT NULL GROUP BY 1
