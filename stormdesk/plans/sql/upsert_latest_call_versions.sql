SELECT id, cad_number, received_datetime, close_datetime, call_type_final_desc, day, source_file, row_in_file FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY day DESC, source_file DESC, row_in_file DESC) AS rn FROM calls) WHERE rn = 1
