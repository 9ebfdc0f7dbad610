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
), moments AS (
    SELECT patient_id, reading_ts,
           count(*) FILTER (alert_level <> 'Normal') AS alerts,
           bool_or(alert_level = 'Critical') AS is_critical
    FROM classified
    WHERE patient_id IS NOT NULL AND reading_ts IS NOT NULL
    GROUP BY patient_id, reading_ts
), runs AS (
    SELECT *, count_if(alerts = 0) OVER history AS run, lead(reading_ts) OVER history AS next_ts
    FROM moments
    WINDOW history AS (PARTITION BY patient_id ORDER BY reading_ts)
)
SELECT patient_id, min(reading_ts) AS start_ts, max(reading_ts) AS last_alert_ts,
       last(next_ts ORDER BY reading_ts) AS cleared_ts, sum(alerts)::BIGINT AS alert_count,
       if(bool_or(is_critical), 'Critical', 'Warning') AS peak_level
FROM runs
WHERE alerts > 0
GROUP BY patient_id, run
