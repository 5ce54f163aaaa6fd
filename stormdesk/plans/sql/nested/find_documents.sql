SELECT _id, id, cad_number, received_datetime, close_datetime, call_type_original_desc, call_type_final_desc, sensitive_call, analysis_neighborhood, day, weather FROM docs WHERE coalesce(sensitive_call AND analysis_neighborhood IS NOT NULL, false)
