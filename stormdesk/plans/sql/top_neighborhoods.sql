SELECT analysis_neighborhood, count(*) AS count FROM docs WHERE analysis_neighborhood IS NOT NULL GROUP BY 1 ORDER BY count DESC, analysis_neighborhood LIMIT 10
