SELECT CAST(count(*) FILTER (WHERE call_type_final_desc IS NOT DISTINCT FROM call_type_original_desc) AS BIGINT) AS count, call_type_original_desc FROM docs WHERE sensitive_call GROUP BY 2 ORDER BY count DESC, call_type_original_desc NULLS FIRST LIMIT 10
