SELECT id, cad_number, received_datetime, close_datetime, call_type_original_desc, call_type_final_desc, sensitive_call, analysis_neighborhood, source_file, row_in_file, DATE '2022-06-30' AS day FROM dispatch_calls WHERE starts_with(received_datetime, '2022-06-30')
