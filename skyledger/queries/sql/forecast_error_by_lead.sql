-- uses: settled_forecasts
SELECT ceil(epoch(timestamp - fetched_at) / 3600)::BIGINT AS lead_hours, count(*) AS forecasts,
       avg(forecast_c - settled_c) AS bias_c, avg(abs(forecast_c - settled_c)) AS mae_c,
       sqrt(avg((forecast_c - settled_c) ** 2)) AS rmse_c
FROM settled_forecasts
GROUP BY lead_hours
