-- uses: wide_readings
-- Headroom is worked out in whole numbers, so that halves are recognised exactly.
WITH newest AS (
    SELECT DISTINCT ON (equipment_id) *
    FROM wide_readings
    ORDER BY equipment_id, reading_ts DESC NULLS LAST, reading_id DESC NULLS LAST,
             vibration_mm_s DESC NULLS LAST, temperature_c DESC NULLS LAST,
             pressure_bar DESC NULLS LAST
), scaled AS (
    SELECT *,
           (vibration_mm_s * 1000)::BIGINT * sign(vibration_threshold) AS v,
           nullif(abs(vibration_threshold * 1000)::BIGINT, 0) AS v_limit,
           abs(temperature_c * 1000)::BIGINT AS t,
           nullif(abs(temperature_threshold * 1000)::BIGINT, 0) AS t_limit,
           sign(v_limit - v) * ((2000 * abs(v_limit - v) + v_limit) // (2 * v_limit)) AS v_tenths,
           sign(t_limit - t) * ((2000 * abs(t_limit - t) + t_limit) // (2 * t_limit)) AS t_tenths
    FROM equipment JOIN newest USING (equipment_id)
)
SELECT equipment_id, equipment_name, equipment_type, criticality, location,
       vibration_mm_s AS current_vibration, vibration_threshold,
       temperature_c AS current_temperature, temperature_threshold,
       pressure_bar AS current_pressure, pressure_threshold,
       CASE WHEN 10 * vibration_mm_s > 9 * vibration_threshold
              OR 10 * temperature_c > 9 * temperature_threshold THEN 'WARNING'
            WHEN vibration_mm_s > vibration_threshold THEN 'CRITICAL'
            ELSE 'HEALTHY' END AS health_status,
       (CASE WHEN v_tenths < t_tenths THEN v_tenths WHEN v_tenths >= t_tenths THEN t_tenths END
        * 0.1)::DECIMAL(12, 1) AS health_score_pct
FROM scaled
