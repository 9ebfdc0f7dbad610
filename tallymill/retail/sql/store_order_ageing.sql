WITH typed AS (
    SELECT txn_id, customer_id, try_strptime(trim(order_date), '%Y-%m-%d')::DATE AS order_date
    FROM commerce_txns
)
SELECT *,
       year(order_date)::INTEGER AS order_year,
       month(order_date)::INTEGER AS order_month,
       2026 AS current_year,
       strftime(order_date, '%d-%b-%Y') AS formatted_date,
       (DATE '2026-01-01' - order_date)::INTEGER AS days_since_order
FROM typed
