WITH typed AS (
    SELECT region, try_strptime(trim(order_date), '%Y-%m-%d')::DATE AS order_date,
           unit_price, txn_id
    FROM commerce_txns
)
SELECT row_number() OVER (
           ORDER BY region NULLS FIRST, order_date DESC, unit_price DESC, txn_id NULLS FIRST
       ) AS position,
       *
FROM typed
