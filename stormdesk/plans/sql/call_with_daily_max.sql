SELECT d._id, d.received_datetime, d.analysis_neighborhood, d.sensitive_call, d.call_type_original_desc, m.max_weather_val FROM docs d JOIN (SELECT CAST(received_datetime AS DATE) AS rd, max(max_value) AS max_weather_val FROM docs GROUP BY 1) m ON m.rd = CAST(d.received_datetime AS DATE) WHERE d._id = (SELECT min(_id) FROM docs)
