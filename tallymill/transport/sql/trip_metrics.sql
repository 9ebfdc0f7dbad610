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
SELECT trip_id, dispatch_ts, promised_ts, actual_ts,
       seconds / 3600 AS delay_hours,
       if(actual_ts < dispatch_ts, 0, date_diff('second', dispatch_ts, actual_ts)) / 3600
           AS trip_hours,
       if(trip_hours > 0, distance_km / trip_hours, 0) AS avg_speed_kmph
FROM delays
