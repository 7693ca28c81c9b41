SELECT row_number() OVER (
           ORDER BY ingested_at DESC, reading_id DESC, equipment_id DESC NULLS LAST,
                    reading_ts DESC NULLS LAST, vibration_mm_s DESC NULLS LAST,
                    temperature_c DESC NULLS LAST, pressure_bar DESC NULLS LAST,
                    current_a DESC NULLS LAST, operational_hours DESC NULLS LAST
       ) AS list_rank, *
FROM sensor_readings_realtime
QUALIFY list_rank <= 200
