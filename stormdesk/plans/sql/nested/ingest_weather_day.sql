SELECT day, weather FROM daily WHERE day = DATE '2022-06-28'
