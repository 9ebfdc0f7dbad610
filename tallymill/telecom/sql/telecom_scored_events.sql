WITH typed AS (
    SELECT * REPLACE (try_strptime(trim(event_date), '%Y-%m-%d')::DATE AS event_date)
    FROM telecom_usage
)
SELECT event_id, user_id, event_date,
       voice_minutes + sms_count AS total_activity,
       data_mb + 0.5 * voice_minutes + 0.1::DOUBLE * sms_count AS usage_score,
       latency_ms > 100 OR dropped_calls > 2 AS is_risky,
       epoch(event_date)::BIGINT AS event_epoch_seconds,
       event_date::TIMESTAMP AS event_ts
FROM typed
