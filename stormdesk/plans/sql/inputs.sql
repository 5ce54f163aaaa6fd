-- Shared inputs: typed calls, chosen weather responses, daily reading lists
-- (collection period 2022-01-01 .. 2023-01-31, PRCP) and stored documents.
WITH
typed AS (
    SELECT
        id,
        cad_number,
        CASE WHEN regexp_full_match(received_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?')
             THEN try_cast(received_datetime AS TIMESTAMP) END AS received_datetime,
        CASE WHEN regexp_full_match(close_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?')
             THEN try_cast(close_datetime AS TIMESTAMP) END AS close_datetime,
        nullif(call_type_original_desc, '') AS call_type_original_desc,
        nullif(call_type_final_desc, '') AS call_type_final_desc,
        coalesce(sensitive_call = 'True', false) AS sensitive_call,
        nullif(analysis_neighborhood, '') AS analysis_neighborhood,
        nullif(disposition, '') AS disposition,
        nullif(priority_final, '') AS priority_final,
        intersection_point AS point,
        landing_day AS day,
        source_file,
        row_in_file
    FROM dispatch_calls
),
calls AS (
    SELECT * FROM typed WHERE received_datetime IS NOT NULL
),
responses AS (
    SELECT
        drop_id, landing_day, request_start, fetched_at, file_name,
        from_json(content, '{"results":[{"date":"VARCHAR","datatype":"VARCHAR","station":"VARCHAR","attributes":"VARCHAR","value":"DOUBLE"}]}').results AS results
    FROM weather_drops
    WHERE http_status = 200 AND CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' ELSE false END
),
readings AS (
    SELECT
        drop_id, request_start, landing_day, fetched_at, file_name,
        CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS pos,
        unnest(results) AS r
    FROM responses
),
parsed_readings AS (
    SELECT
        drop_id, pos, landing_day, request_start, fetched_at, file_name,
        r.date AS date_text,
        CASE WHEN regexp_full_match(r.date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
             THEN try_cast(r.date AS TIMESTAMP) END AS date,
        r.datatype AS datatype, r.station AS station, r.attributes AS attributes, r.value AS value
    FROM readings
),
bad_responses AS (
    SELECT DISTINCT drop_id FROM parsed_readings WHERE date IS NULL
),
chosen AS (
    SELECT drop_id, request_start, file_name FROM (
        SELECT drop_id, request_start, file_name,
               row_number() OVER (PARTITION BY request_start, file_name
                                  ORDER BY fetched_at DESC, drop_id DESC) AS rn
        FROM responses
        WHERE drop_id NOT IN (SELECT drop_id FROM bad_responses)
    ) WHERE rn = 1
),
chosen_readings AS (
    SELECT c.request_start AS day, c.file_name, p.pos, p.date, p.datatype, p.station, p.attributes, p.value
    FROM chosen c JOIN parsed_readings p USING (drop_id)
    WHERE CAST(p.date AS DATE) = c.request_start
),
daily AS (
    SELECT d.day,
           coalesce(list({'date': k.date, 'datatype': k.datatype, 'station': k.station,
                          'attributes': k.attributes, 'value': k.value}
                         ORDER BY k.station, k.pos) FILTER (WHERE k.pos IS NOT NULL), []) AS weather
    FROM (SELECT DISTINCT request_start AS day FROM chosen
          WHERE request_start BETWEEN DATE '2022-01-01' AND DATE '2023-01-31') d
    LEFT JOIN (SELECT * FROM chosen_readings WHERE datatype = 'PRCP') k USING (day)
    GROUP BY d.day
),
firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY day, source_file, row_in_file) AS rn
        FROM calls WHERE day IN (SELECT day FROM daily)
    ) WHERE rn = 1
),
docs AS (
    SELECT f.id AS _id, f.*, d.weather,
           list_max([x.value FOR x IN d.weather]) AS max_value
    FROM firsts f JOIN daily d USING (day)
),
-- The latest version of every call, and its neighbourhood: its own, or that of the nearest call with one.
located AS (
    SELECT c.id, c.call_type_original_desc, n.name,
           CAST(nullif(regexp_extract(c.point, '^POINT \((\S+) (\S+)\)$', 1), '') AS DECIMAL(17, 9)) AS x,
           CAST(nullif(regexp_extract(c.point, '^POINT \((\S+) (\S+)\)$', 2), '') AS DECIMAL(17, 9)) AS y
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY day DESC, source_file DESC, row_in_file DESC) AS rn FROM calls) c
    LEFT JOIN neighborhoods n
        ON upper(trim(regexp_replace(c.analysis_neighborhood, '[\s\x{00A0}]+', ' ', 'g'))) = upper(n.name)
    WHERE rn = 1
),
nearest AS (
    SELECT a.id, min({'square': (a.x - k.x) * (a.x - k.x) + (a.y - k.y) * (a.y - k.y), 'name': k.name}) AS best
    FROM located a JOIN located k ON a.name IS NULL AND k.name IS NOT NULL AND a.x IS NOT NULL AND k.x IS NOT NULL
    GROUP BY a.id
),
filled AS (
    SELECT id, call_type_original_desc, coalesce(p.name, best.name) AS neighborhood,
           CASE WHEN p.name IS NOT NULL THEN 'given' WHEN best IS NOT NULL THEN 'nearest' ELSE 'none' END AS source,
           sqrt(CAST(best.square AS DOUBLE)) AS distance
    FROM located p LEFT JOIN nearest USING (id)
),
