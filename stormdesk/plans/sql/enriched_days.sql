SELECT DISTINCT day FROM docs WHERE day BETWEEN DATE '2022-01-01' AND DATE '2022-01-31' ORDER BY day
