SELECT id, cad_number, received_datetime, close_datetime, call_type_original_desc, call_type_final_desc, sensitive_call, analysis_neighborhood, day, source_file, row_in_file FROM calls
