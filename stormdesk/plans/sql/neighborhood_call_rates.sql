SELECT n.nbhd_id, n.name, coalesce(c.calls, 0) AS calls, coalesce(c.calls, 0) * 1000.0 / n.population AS per_1000, coalesce(c.calls, 0) / n.area_km2 AS per_km2 FROM neighborhoods n LEFT JOIN (SELECT analysis_neighborhood, count(*) AS calls FROM docs GROUP BY 1) c ON c.analysis_neighborhood = n.name
