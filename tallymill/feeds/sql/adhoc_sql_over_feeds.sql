WITH facts AS (
    SELECT 'retail_net_sales' AS measure,
           try_strptime(trim(order_date), '%Y-%m-%d')::DATE AS day,
           quantity * unit_price * (1 - discount_rate) AS amount
    FROM commerce_txns
    UNION ALL
    SELECT 'subscriber_data_mb', try_strptime(trim(event_date), '%Y-%m-%d')::DATE, data_mb
    FROM telecom_usage
    WHERE user_id IN (SELECT user_id FROM subscriber_profiles)
    UNION ALL
    SELECT 'risky_merchant_payouts',
           try_strptime(trim(settlement_ts), '%Y-%m-%d %H:%M:%S')::DATE,
           gross_amount - fee_amount
    FROM settlements
    WHERE settlement_status = 'SUCCESS' AND merchant_id IN (
        SELECT merchant_id FROM merchants WHERE try_cast(risk_score AS DOUBLE) >= 70
    )
)
SELECT measure, date_trunc('month', day)::DATE AS month, count(*) AS records, sum(amount) AS volume
FROM facts
GROUP BY ALL
