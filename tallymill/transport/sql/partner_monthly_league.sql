WITH trips AS (
    SELECT * REPLACE (
        try_strptime(trim(dispatch_ts), '%Y-%m-%d %H:%M:%S') AS dispatch_ts,
        try_strptime(trim(promised_ts), '%Y-%m-%d %H:%M:%S') AS promised_ts,
        try_strptime(trim(actual_ts), '%Y-%m-%d %H:%M:%S') AS actual_ts
    )
    FROM delivery_trips
), delays AS (
    SELECT *,
           if(actual_ts < promised_ts, 0, date_diff('second', promised_ts, actual_ts)) AS seconds
    FROM trips
), counted AS (
    SELECT date_trunc('month', promised_ts)::DATE AS trip_month, partner, delay_reason, seconds,
           sum(seconds) OVER (PARTITION BY trip_month, partner, delay_reason) AS reason_seconds
    FROM delays
    WHERE status = 'Completed' AND partner IS NOT NULL AND seconds IS NOT NULL
)
SELECT trip_month, partner,
       count(*) AS trip_count,
       count(*) FILTER (seconds = 0) / count(*) AS on_time_rate,
       avg(seconds) / 3600 AS avg_delay_hours,
       any_value(delay_reason ORDER BY reason_seconds DESC, delay_reason) AS main_reason,
       dense_rank() OVER (PARTITION BY trip_month ORDER BY on_time_rate DESC)::INTEGER
           AS league_rank
FROM counted
GROUP BY trip_month, partner
