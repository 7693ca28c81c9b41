-- uses: wide_readings
-- The true numbers that the sketches estimate.
SELECT period_kind, date_trunc(period_kind, reading_ts)::TIMESTAMP AS period_start,
       count(*) AS reading_count, count(DISTINCT equipment_id) AS reporting_assets
FROM (
    SELECT unnest(['hour', 'day']) AS period_kind, equipment_id, reading_ts
    FROM (SELECT * FROM wide_readings UNION ALL BY NAME SELECT * FROM sensor_values)
    WHERE equipment_id IS NOT NULL AND reading_ts IS NOT NULL
)
GROUP BY ALL
