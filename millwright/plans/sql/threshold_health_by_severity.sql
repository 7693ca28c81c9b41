-- uses: threshold_health
SELECT * REPLACE (
    CASE WHEN current_vibration > vibration_threshold THEN 'CRITICAL' ELSE health_status END
    AS health_status)
FROM threshold_health
