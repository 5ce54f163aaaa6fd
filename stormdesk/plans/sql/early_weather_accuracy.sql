WITH pairs AS (
    SELECT f.file_name, f.request_start AS day, f.drop_id AS final_id, e.drop_id AS early_id
    FROM chosen f JOIN chosen e ON e.file_name = f.file_name AND e.request_start = f.request_start - 1
),
finals AS (
    SELECT p.file_name, p.day, r.station, r.datatype, r.date, arg_min(r.value, r.pos) AS value
    FROM pairs p JOIN parsed_readings r ON r.drop_id = p.final_id AND CAST(r.date AS DATE) = p.day
    WHERE r.value IS NOT NULL GROUP BY ALL
),
earlies AS (
    SELECT p.file_name, p.day, r.station, r.datatype, r.date, arg_min(r.value, r.pos) AS value
    FROM pairs p JOIN parsed_readings r ON r.drop_id = p.early_id AND CAST(r.date AS DATE) = p.day
    WHERE r.value IS NOT NULL GROUP BY ALL
)
SELECT f.station, f.datatype, count(*) AS readings, count(*) FILTER (e.value IS NULL) AS missing,
       count(*) FILTER (e.value <> f.value) AS changed, avg(abs(f.value - e.value)) AS mean_change, max(abs(f.value - e.value)) AS max_change
FROM finals f LEFT JOIN earlies e
    ON e.file_name = f.file_name AND e.day = f.day AND e.date = f.date
    AND e.station IS NOT DISTINCT FROM f.station AND e.datatype IS NOT DISTINCT FROM f.datatype
GROUP BY f.station, f.datatype
