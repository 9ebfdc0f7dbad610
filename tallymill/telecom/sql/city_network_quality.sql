WITH quality AS (
    SELECT date_trunc('month', try_strptime(trim(event_date), '%Y-%m-%d'))::DATE AS event_month,
           city,
           count(*) AS event_count,
           count(DISTINCT user_id) AS user_count,
           avg(latency_ms) AS avg_latency_ms,
           sum(dropped_calls) / count(*) AS dropped_call_rate,
           count(*) FILTER (latency_ms > 100 OR dropped_calls > 2) / count(*) AS risky_share
    FROM telecom_usage
    WHERE city IS NOT NULL AND event_month IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY event_month ORDER BY risky_share DESC)::INTEGER AS risk_rank
FROM quality
