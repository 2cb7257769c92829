-- uses: settled_forecasts
-- The rows on which forecast_bias_model is tested, without the model's own output.
SELECT reading_id, city, timestamp, forecast_c, settled_c
FROM settled_forecasts
WHERE fetched_at::DATE > (SELECT max(fetched_at)::DATE - 4 FROM texts)
