SELECT received_datetime, call_type_original_desc, call_type_final_desc FROM docs WHERE call_type_original_desc <> call_type_final_desc ORDER BY received_datetime, _id LIMIT 10
