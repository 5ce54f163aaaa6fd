SELECT received_datetime, close_datetime FROM docs ORDER BY received_datetime DESC, _id LIMIT 10
