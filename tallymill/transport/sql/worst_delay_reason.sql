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
), worst AS (
    SELECT delay_reason, avg(seconds) / 3600 AS hours
    FROM delays
    WHERE delay_reason IS NOT NULL AND seconds IS NOT NULL
    GROUP BY delay_reason
    ORDER BY hours DESC, delay_reason
    LIMIT 1
)
SELECT coalesce(min(delay_reason), '') AS delay_reason, coalesce(min(hours), 0) AS avg_delay_hours
FROM worst
