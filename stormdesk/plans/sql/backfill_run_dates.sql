SELECT id, cad_number, received_datetime, source_file, row_in_file, CAST(left(received_datetime, 10) AS DATE) AS day FROM dispatch_calls WHERE left(received_datetime, 10) BETWEEN '2022-06-30' AND '2022-07-13' AND regexp_full_match(left(received_datetime, 10), '\d{4}-\d{2}-\d{2}')
