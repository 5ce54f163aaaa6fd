SELECT drop_id, pos, landing_day, request_start, fetched_at, date_text, date, datatype, station, attributes, value FROM parsed_readings
