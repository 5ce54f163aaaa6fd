SELECT analysis_neighborhood, count(*) AS calls, count(*) FILTER (WHERE sensitive_call) AS sensitive, (count(*) FILTER (WHERE sensitive_call)) / count(*) AS share FROM docs WHERE analysis_neighborhood IS NOT NULL GROUP BY 1
