WITH classes AS (SELECT day, CASE WHEN list_max([x.value FOR x IN weather]) > 0 THEN 'wet' ELSE 'dry' END AS day_class FROM daily WHERE list_max([x.value FOR x IN weather]) IS NOT NULL), totals AS (SELECT count(*) FILTER (WHERE day_class = 'wet') AS wet_days, count(*) FILTER (WHERE day_class = 'dry') AS dry_days FROM classes), per AS (SELECT d.analysis_neighborhood, count(*) FILTER (WHERE c.day_class = 'wet') AS wet_calls, count(*) FILTER (WHERE c.day_class = 'dry') AS dry_calls FROM docs d JOIN classes c USING (day) WHERE d.analysis_neighborhood IS NOT NULL GROUP BY 1) SELECT p.analysis_neighborhood, t.wet_days, t.dry_days, p.wet_calls, p.dry_calls, CASE WHEN t.wet_days > 0 THEN p.wet_calls / t.wet_days END AS wet_mean_calls, CASE WHEN t.dry_days > 0 THEN p.dry_calls / t.dry_days END AS dry_mean_calls, CASE WHEN t.dry_days > 0 AND p.dry_calls > 0 THEN (p.wet_calls / t.wet_days) / (p.dry_calls / t.dry_days) END AS wet_dry_ratio FROM per p, totals t
