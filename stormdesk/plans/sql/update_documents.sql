SELECT _id, CASE WHEN close_datetime IS NULL AND call_type_final_desc IS NULL THEN call_type_original_desc ELSE call_type_final_desc END AS call_type_final_desc, close_datetime, CASE WHEN close_datetime IS NULL AND call_type_final_desc IS NULL THEN NULL ELSE analysis_neighborhood END AS analysis_neighborhood FROM docs
