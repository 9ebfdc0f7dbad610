WITH readings AS (
    SELECT observation_id, patient_id, device_status,
           try_strptime(trim(reading_ts), '%Y-%m-%d %H:%M:%S') AS reading_ts,
           try_cast(trunc(try_cast(systolic AS DOUBLE)) AS INTEGER) AS systolic,
           try_cast(trunc(try_cast(heart_rate AS DOUBLE)) AS INTEGER) AS heart_rate
    FROM vital_readings
)
SELECT patient_id, observation_id, reading_ts, systolic, heart_rate, device_status
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY patient_id
    ORDER BY reading_ts DESC, observation_id DESC, systolic DESC, heart_rate DESC,
             device_status DESC
) = 1
