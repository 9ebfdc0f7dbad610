WITH readings AS (
    SELECT observation_id, patient_id, device_status,
           try_strptime(trim(reading_ts), '%Y-%m-%d %H:%M:%S') AS reading_ts,
           try_cast(trunc(try_cast(systolic AS DOUBLE)) AS INTEGER) AS systolic,
           try_cast(trunc(try_cast(heart_rate AS DOUBLE)) AS INTEGER) AS heart_rate
    FROM vital_readings
)
SELECT care_team, count(observation_id) AS alert_count, avg(heart_rate) AS avg_heart_rate
FROM readings JOIN patients USING (patient_id)
WHERE systolic >= 140 OR heart_rate >= 100
GROUP BY care_team
