WITH typed AS (
    SELECT txn_id, customer_id,
           try_strptime(trim(order_date), '%Y-%m-%d')::DATE AS order_date,
           try_strptime(trim(ship_date), '%Y-%m-%d')::DATE AS ship_date,
           try_strptime(trim(delivery_date), '%Y-%m-%d')::DATE AS delivery_date,
           quantity * unit_price AS gross_amount,
           quantity * unit_price * (1 - discount_rate) AS net_amount
    FROM commerce_txns
)
SELECT *,
       (delivery_date - ship_date)::INTEGER AS delivery_days,
       delivery_date - ship_date <= 5 AS is_on_time
FROM typed
