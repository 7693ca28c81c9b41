-- uses: readings_long, asset_limits
WITH breakdowns AS (
    SELECT DISTINCT equipment_id, failure_date
    FROM failure_history SEMI JOIN equipment USING (equipment_id)
    WHERE failure_date < TIMESTAMP '2024-01-31'
), judged AS (
    SELECT *, CASE WHEN sensor_value NOT BETWEEN low AND high THEN 'critical'
                   WHEN sensor_value > high - 0.1 * abs(high) THEN 'warning'
                   ELSE 'normal' END AS state
    FROM readings_long JOIN asset_limits USING (equipment_id, sensor_type)
), looking_back AS (
    SELECT *, row_number() OVER back AS age,
           count(*) FILTER (state = 'normal') OVER back AS normal_since
    FROM breakdowns JOIN judged USING (equipment_id)
    WHERE reading_ts < failure_date
    WINDOW back AS (PARTITION BY equipment_id, failure_date, sensor_type
                    ORDER BY reading_ts DESC, reading_id DESC, sensor_value DESC)
), counted AS (
    SELECT equipment_id, failure_date,
           count(*) FILTER (age = 1 AND state = 'critical') AS critical_sensors,
           count(*) FILTER (age = 1 AND state = 'warning') AS warning_sensors,
           greatest(100 - 22.5 * critical_sensors - 10 * warning_sensors, 0) AS score,
           min(reading_ts) FILTER (normal_since = 0) AS warned_since
    FROM looking_back
    GROUP BY equipment_id, failure_date
)
SELECT equipment_id, failure_date,
       CASE WHEN score IS NULL THEN 'NO_DATA' WHEN score < 100 THEN 'WARNED' ELSE 'MISSED' END
           AS outcome,
       score::DECIMAL(4, 1) AS health_score, critical_sensors, warning_sensors, warned_since,
       (epoch_us(failure_date) - epoch_us(warned_since)) / 3600e6 AS lead_hours
FROM breakdowns LEFT JOIN counted USING (equipment_id, failure_date)
