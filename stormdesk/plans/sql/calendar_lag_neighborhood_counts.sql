WITH dn AS (SELECT analysis_neighborhood, CAST(received_datetime AS DATE) AS received_date, count(*) AS count FROM docs WHERE analysis_neighborhood IS NOT NULL GROUP BY 1, 2) SELECT a.analysis_neighborhood, a.received_date, a.count, coalesce(b.count, 0) AS count_n_days_earlier FROM dn a LEFT JOIN dn b ON a.analysis_neighborhood = b.analysis_neighborhood AND b.received_date = a.received_date - INTERVAL 7 DAY
