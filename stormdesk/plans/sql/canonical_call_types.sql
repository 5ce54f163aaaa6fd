SELECT call_type_original_desc AS raw, nullif(upper(regexp_replace(regexp_replace(call_type_original_desc, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[\s\x{00A0}]+', ' ', 'g')), '') AS canonical, count(*) AS row_count FROM calls WHERE call_type_original_desc IS NOT NULL GROUP BY 1
