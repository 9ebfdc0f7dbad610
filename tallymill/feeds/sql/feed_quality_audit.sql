WITH cells (table_name, column_name, kind, raw) AS (
    SELECT 'commerce_txns', 'order_date', 'date', order_date FROM commerce_txns
    UNION ALL SELECT 'commerce_txns', 'ship_date', 'date', ship_date FROM commerce_txns
    UNION ALL SELECT 'commerce_txns', 'delivery_date', 'date', delivery_date FROM commerce_txns
    UNION ALL SELECT 'telecom_usage', 'event_date', 'date', event_date FROM telecom_usage
    UNION ALL SELECT 'kyc_customers', 'onboarding_date', 'date', onboarding_date FROM kyc_customers
    UNION ALL SELECT 'settlements', 'settlement_ts', 'time', settlement_ts FROM settlements
    UNION ALL SELECT 'vital_readings', 'reading_ts', 'time', reading_ts FROM vital_readings
    UNION ALL SELECT 'ad_impressions', 'impression_ts', 'time', impression_ts FROM ad_impressions
    UNION ALL SELECT 'delivery_trips', 'dispatch_ts', 'time', dispatch_ts FROM delivery_trips
    UNION ALL SELECT 'delivery_trips', 'promised_ts', 'time', promised_ts FROM delivery_trips
    UNION ALL SELECT 'delivery_trips', 'actual_ts', 'time', actual_ts FROM delivery_trips
    UNION ALL SELECT 'vital_readings', 'systolic', 'number', systolic FROM vital_readings
    UNION ALL SELECT 'vital_readings', 'heart_rate', 'number', heart_rate FROM vital_readings
    UNION ALL SELECT 'merchants', 'risk_score', 'number', risk_score FROM merchants
)
SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) FILTER (raw IS NULL) AS null_count,
       count(raw) FILTER (
           CASE kind
               WHEN 'date' THEN try_strptime(trim(raw), '%Y-%m-%d') IS NULL
               WHEN 'time' THEN try_strptime(trim(raw), '%Y-%m-%d %H:%M:%S') IS NULL
               ELSE try_cast(trunc(try_cast(raw AS DOUBLE)) AS INTEGER) IS NULL
           END
       ) AS unreadable_count
FROM cells
GROUP BY table_name, column_name
