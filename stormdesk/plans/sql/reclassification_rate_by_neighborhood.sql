SELECT analysis_neighborhood, count(*) FILTER (WHERE o IS NOT NULL AND f IS NOT NULL) AS calls, count(*) FILTER (WHERE o IS NOT NULL AND f IS NOT NULL AND o <> f) AS changed, CASE WHEN count(*) FILTER (WHERE o IS NOT NULL AND f IS NOT NULL) > 0 THEN (count(*) FILTER (WHERE o IS NOT NULL AND f IS NOT NULL AND o <> f)) / (count(*) FILTER (WHERE o IS NOT NULL AND f IS NOT NULL)) END AS rate FROM (SELECT analysis_neighborhood, nullif(upper(regexp_replace(regexp_replace(call_type_original_desc, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[\s\x{00A0}]+', ' ', 'g')), '') AS o, nullif(upper(regexp_replace(regexp_replace(call_type_final_desc, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[\s\x{00A0}]+', ' ', 'g')), '') AS f FROM docs WHERE analysis_neighborhood IS NOT NULL) GROUP BY 1
