WITH trips AS (
    SELECT * REPLACE (
        try_strptime(trim(dispatch_ts), '%Y-%m-%d %H:%M:%S') AS dispatch_ts,
        try_strptime(trim(promised_ts), '%Y-%m-%d %H:%M:%S') AS promised_ts,
        try_strptime(trim(actual_ts), '%Y-%m-%d %H:%M:%S') AS actual_ts
    )
    FROM delivery_trips
), examples AS (
    SELECT partner, distance_km AS km, date_diff('second', dispatch_ts, actual_ts) / 60 AS taken
    FROM trips
    WHERE status = 'Completed' AND km > 0 AND taken > 0
), fitted AS (
    SELECT partner,
           count(*) AS trip_count,
           regr_intercept(taken, km) AS base_minutes,
           regr_slope(taken, km) AS minutes_per_km
    FROM examples
    GROUP BY partner
    HAVING count(*) >= 10 AND count(DISTINCT km) > 1
)
SELECT partner, trip_count, base_minutes, minutes_per_km,
       sqrt(avg(pow(taken - base_minutes - minutes_per_km * km, 2))) AS rmse_minutes
FROM examples JOIN fitted USING (partner)
GROUP BY ALL
