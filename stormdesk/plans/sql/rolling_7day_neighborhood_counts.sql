WITH dn AS (SELECT analysis_neighborhood, CAST(received_datetime AS DATE) AS received_date, count(*) AS count FROM docs WHERE analysis_neighborhood IS NOT NULL GROUP BY 1, 2) SELECT analysis_neighborhood, received_date, count, sum(count) OVER (PARTITION BY analysis_neighborhood ORDER BY received_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)::BIGINT AS count_7d FROM dn
