SELECT _id, cad_number, received_datetime FROM docs WHERE NOT sensitive_call
