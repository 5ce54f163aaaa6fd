SELECT day, weather FROM daily
