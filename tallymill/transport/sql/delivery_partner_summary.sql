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
)
SELECT partner,
       sum(seconds) / 3600 AS total_delay_hours,
       avg(fare_amount) AS avg_fare,
       count(trip_id) AS trip_count
FROM delays
WHERE status = 'Completed'
GROUP BY partner
