SELECT _id, call_type_original_desc, list_filter(weather, lambda r: r.value >= 5.0)[1:1] AS weather FROM docs WHERE regexp_matches(call_type_original_desc, '(?i)traffic|noise') AND len(list_filter(weather, lambda r: r.value >= 5.0)) > 0 ORDER BY _id
