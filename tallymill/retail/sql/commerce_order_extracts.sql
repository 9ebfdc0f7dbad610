WITH typed AS (
    SELECT txn_id, customer_id, returned, region,
           try_strptime(trim(order_date), '%Y-%m-%d')::DATE AS order_date,
           quantity * unit_price * (1 - discount_rate) AS net_amount
    FROM commerce_txns
), extracts AS (
    SELECT 'returned' AS extract_name, * FROM typed WHERE returned = 'Y'
    UNION ALL
    SELECT 'region', * FROM typed WHERE region = 'South'
    UNION ALL
    SELECT 'high_value', * FROM typed WHERE net_amount > 5000
    UNION ALL
    SELECT 'date_range', * FROM typed WHERE order_date BETWEEN '2025-01-01' AND '2025-01-31'
)
SELECT extract_name, txn_id, customer_id, order_date, net_amount FROM extracts
