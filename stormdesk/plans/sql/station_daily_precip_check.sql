SELECT c.request_start AS day, regexp_extract(c.file_name, '^precip_(.*)\.json$', 1) AS station, (SELECT value FROM chosen_readings k WHERE k.day = c.request_start AND k.file_name = c.file_name AND k.datatype = 'PRCP' ORDER BY k.pos LIMIT 1) AS daily, (SELECT sum(value) FROM chosen_readings k WHERE k.day = c.request_start AND k.file_name = c.file_name AND k.datatype = 'HPCP') AS hourly_sum, (SELECT count(value) FROM chosen_readings k WHERE k.day = c.request_start AND k.file_name = c.file_name AND k.datatype = 'HPCP') AS hours FROM chosen c
