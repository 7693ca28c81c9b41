-- uses: rul_predictions
SELECT count(*) AS assets,
       count(*) FILTER (predicted_days_to_failure <= 7) AS imminent_assets,
       count(*) FILTER (predicted_days_to_failure BETWEEN 8 AND 30) AS soon_assets,
       avg(predicted_days_to_failure) AS avg_days_to_failure
FROM rul_predictions
