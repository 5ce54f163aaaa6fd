SELECT analysis_neighborhood, received_date, count, lag(count, 7) OVER (PARTITION BY analysis_neighborhood ORDER BY received_date) AS count_n_days_ago FROM (SELECT analysis_neighborhood, CAST(received_datetime AS DATE) AS received_date, count(*) AS count FROM docs WHERE analysis_neighborhood IS NOT NULL GROUP BY 1, 2) ORDER BY count DESC, count_n_days_ago ASC NULLS FIRST, received_date, analysis_neighborhood LIMIT 7
