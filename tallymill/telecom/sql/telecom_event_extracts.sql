WITH typed AS (
    SELECT * REPLACE (try_strptime(trim(event_date), '%Y-%m-%d')::DATE AS event_date)
    FROM telecom_usage
), extracts AS (
    SELECT 'roaming' AS extract_name, * FROM typed WHERE roaming = 'Y'
    UNION ALL
    SELECT 'high_latency', * FROM typed WHERE latency_ms > 100
    UNION ALL
    SELECT 'date_range', * FROM typed WHERE event_date BETWEEN '2025-01-01' AND '2025-01-31'
)
SELECT extract_name, event_id, user_id, event_date, latency_ms FROM extracts
