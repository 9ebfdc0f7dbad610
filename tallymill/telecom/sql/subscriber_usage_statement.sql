WITH holders AS (
    SELECT row_number() OVER () AS holder, user_id, plan_id FROM subscriber_profiles
), typed AS (
    SELECT * REPLACE (try_strptime(trim(event_date), '%Y-%m-%d')::DATE AS event_date)
    FROM telecom_usage
)
SELECT holders.user_id, plan_id,
       count(typed.user_id) AS event_count,
       count(DISTINCT event_date) AS active_days,
       max(event_date) AS last_event_date,
       sum(data_mb) AS total_data_mb,
       count(*) FILTER (roaming = 'Y') AS roaming_events,
       count(*) FILTER (latency_ms > 100 OR dropped_calls > 2) AS risky_events
FROM holders LEFT JOIN typed ON holders.user_id = typed.user_id
GROUP BY holder, holders.user_id, plan_id
