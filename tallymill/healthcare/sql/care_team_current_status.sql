WITH readings AS (
    SELECT observation_id, patient_id, device_status,
           try_strptime(trim(reading_ts), '%Y-%m-%d %H:%M:%S') AS reading_ts,
           try_cast(trunc(try_cast(systolic AS DOUBLE)) AS INTEGER) AS systolic,
           try_cast(trunc(try_cast(heart_rate AS DOUBLE)) AS INTEGER) AS heart_rate
    FROM vital_readings
), classified AS (
    SELECT *,
           CASE WHEN systolic >= 180 OR heart_rate >= 130 THEN 'Critical'
                WHEN systolic >= 140 OR heart_rate >= 100 THEN 'Warning'
                ELSE 'Normal' END AS alert_level
    FROM readings
), newest AS (
    SELECT patient_id, alert_level FROM classified
    QUALIFY row_number() OVER (
        PARTITION BY patient_id
        ORDER BY reading_ts DESC, observation_id DESC, systolic DESC, heart_rate DESC,
                 device_status DESC
    ) = 1
)
SELECT care_team,
       count(DISTINCT patient_id) AS patient_count,
       count(DISTINCT patient_id) FILTER (alert_level = 'Critical') AS critical,
       count(DISTINCT patient_id) FILTER (alert_level = 'Warning') AS warning,
       count(DISTINCT patient_id) FILTER (alert_level = 'Normal') AS normal,
       count(DISTINCT patient_id) FILTER (alert_level IS NULL) AS no_reading
FROM patients LEFT JOIN newest USING (patient_id)
WHERE patient_id IS NOT NULL
GROUP BY care_team
