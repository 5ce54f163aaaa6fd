SELECT call_type_original_desc, count(*) AS count FROM docs GROUP BY 1 ORDER BY count DESC, call_type_original_desc ASC NULLS FIRST LIMIT 10
