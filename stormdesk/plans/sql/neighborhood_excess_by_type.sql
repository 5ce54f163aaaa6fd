WITH typed_calls AS (
    SELECT neighborhood, nullif(upper(trim(regexp_replace(call_type_original_desc, '[\s\x{00A0}]+', ' ', 'g'))), '') AS call_type
    FROM filled WHERE neighborhood IS NOT NULL
),
types AS (SELECT call_type, count(*) AS total FROM typed_calls GROUP BY 1)
SELECT n.nbhd_id, n.name, t.call_type, count(c.neighborhood) AS calls,
       any_value(t.total) * n.population / (SELECT sum(population) FROM neighborhoods) AS expected,
       count(c.neighborhood) - any_value(t.total) * n.population / (SELECT sum(population) FROM neighborhoods) AS excess
FROM neighborhoods n CROSS JOIN types t
LEFT JOIN typed_calls c ON c.neighborhood = n.name AND c.call_type IS NOT DISTINCT FROM t.call_type
GROUP BY n.nbhd_id, n.name, t.call_type, n.population
