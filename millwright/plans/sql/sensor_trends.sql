-- uses: readings_long
WITH ordered AS (
    SELECT *, row_number() OVER newest_first AS place, first(reading_ts) OVER newest_first AS newest
    FROM readings_long
    WHERE equipment_id IS NOT NULL AND sensor_type IS NOT NULL AND reading_ts IS NOT NULL
    WINDOW newest_first AS (
        PARTITION BY equipment_id, sensor_type
        ORDER BY reading_ts DESC, reading_id DESC NULLS LAST, sensor_value DESC)
), fitted AS (
    SELECT equipment_id, sensor_type,
           arg_min(sensor_value, place) AS current_value,
           max(reading_ts) AS last_reading_ts,
           count(*)::INTEGER AS points_used,
           CASE WHEN min(reading_ts) < max(reading_ts) THEN regr_slope(
               sensor_value::DOUBLE, (epoch_us(reading_ts) - epoch_us(newest)) / 3.6e9) END AS slope
    FROM ordered
    WHERE place <= 5
    GROUP BY ALL
)
SELECT * EXCLUDE (slope),
       CASE WHEN abs(slope) <= 1e-9 THEN 0 ELSE slope END AS slope_per_hour,
       CASE WHEN slope > 1e-9 THEN 'INCREASING' WHEN slope < -1e-9 THEN 'DECREASING'
            ELSE 'STABLE' END AS trend_direction
FROM fitted
