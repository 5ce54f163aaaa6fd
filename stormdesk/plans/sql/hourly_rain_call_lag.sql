WITH rain AS (SELECT date_trunc('hour', date) AS hour, avg(value) AS precip_mm FROM chosen_readings WHERE datatype = 'HPCP' AND value IS NOT NULL AND day BETWEEN DATE '2022-01-01' AND DATE '2023-01-31' GROUP BY 1), c AS (SELECT date_trunc('hour', received_datetime) AS hour, count(*) AS calls FROM docs GROUP BY 1), lags AS (SELECT range AS lag_hours FROM range(0, 4)), pairs AS (SELECT l.lag_hours, c.calls, r.precip_mm FROM lags l, rain r JOIN c ON c.hour = r.hour + to_hours(l.lag_hours)) SELECT lag_hours, count(*) AS hours, CASE WHEN count(*) >= 2 AND stddev_samp(precip_mm) > 0 AND stddev_samp(calls) > 0 THEN covar_samp(precip_mm, calls) / (stddev_samp(precip_mm) * stddev_samp(calls)) END AS correlation, count(*) FILTER (WHERE precip_mm > 0) AS wet_hours, avg(calls) FILTER (WHERE precip_mm > 0) AS wet_mean_calls, avg(calls) FILTER (WHERE precip_mm = 0) AS dry_mean_calls FROM pairs GROUP BY 1
