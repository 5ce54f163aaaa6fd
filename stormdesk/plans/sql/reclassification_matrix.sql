SELECT o AS original_type, f AS final_type, count(*) AS count FROM (SELECT nullif(upper(regexp_replace(regexp_replace(call_type_original_desc, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[\s\x{00A0}]+', ' ', 'g')), '') AS o, nullif(upper(regexp_replace(regexp_replace(call_type_final_desc, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[\s\x{00A0}]+', ' ', 'g')), '') AS f FROM docs) WHERE o IS NOT NULL AND f IS NOT NULL AND o <> f GROUP BY 1, 2
