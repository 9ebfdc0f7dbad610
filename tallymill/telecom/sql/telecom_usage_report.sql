WITH users AS (
    SELECT user_id, sum(data_mb) AS volume,
           count(*) FILTER (latency_ms > 100 OR dropped_calls > 2) AS risky
    FROM telecom_usage
    GROUP BY user_id
)
(SELECT 'top_users' AS section, user_id::VARCHAR AS label, volume AS value
 FROM users ORDER BY volume DESC, user_id NULLS FIRST LIMIT 5)
UNION ALL
(SELECT 'heaviest_user', user_id::VARCHAR, volume
 FROM users ORDER BY volume DESC, user_id NULLS FIRST LIMIT 1)
UNION ALL
(SELECT 'risky_users', user_id::VARCHAR, risky
 FROM users WHERE risky > 0 ORDER BY risky DESC, user_id NULLS FIRST LIMIT 5)
UNION ALL
SELECT 'city_latency', city, avg(latency_ms) FROM telecom_usage GROUP BY ALL
UNION ALL
SELECT 'city_users', city, count(DISTINCT user_id) FROM telecom_usage GROUP BY ALL
UNION ALL
(SELECT 'top_plan', plan, count(*)
 FROM telecom_usage GROUP BY ALL ORDER BY 3 DESC, 2 NULLS FIRST LIMIT 1)
UNION ALL
SELECT 'plan_drop_rate', plan, sum(dropped_calls) / count(*) FROM telecom_usage GROUP BY ALL
UNION ALL
SELECT 'plan_data', plan, avg(data_mb) FROM telecom_usage GROUP BY ALL
UNION ALL
SELECT 'daily_data', try_strptime(trim(event_date), '%Y-%m-%d')::DATE::VARCHAR, sum(data_mb)
FROM telecom_usage GROUP BY ALL
UNION ALL
(SELECT 'top_device', device_type, avg(data_mb + 0.5 * voice_minutes + 0.1 * sms_count)
 FROM telecom_usage GROUP BY ALL ORDER BY 3 DESC, 2 NULLS FIRST LIMIT 1)
